WITH d AS (SELECT DISTINCT topic, partition, "offset", value FROM pose_records
           WHERE value IS NOT NULL AND octet_length(value) >= 5),
ids AS (SELECT TRY_CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) AS schema_id, count(*) AS records FROM d GROUP BY 1)
SELECT ids.schema_id, ids.records, s.subject, s.version
FROM ids LEFT JOIN schema_versions s ON s.schema_id = ids.schema_id
