-- Distinct raw pose records with the first failing frame check (null when accepted).
SELECT DISTINCT topic, partition, "offset", key, value, timestamp,
       CASE WHEN key IS NULL THEN 'null_key'
            WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) <> 25 THEN 'bad_length'
            WHEN substr(hex(value), 1, 2) <> '00' THEN 'bad_magic'
            WHEN TRY_CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) NOT IN
                 (SELECT schema_id FROM schema_versions WHERE subject = 'fleet.positions-value') THEN 'unknown_schema'
       END AS reason
FROM pose_records
