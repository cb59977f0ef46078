WITH copies AS (SELECT topic, partition, "offset", count(*) AS n FROM pose_records GROUP BY ALL),
xy AS (
    SELECT c.*,
           -- float32 NaN: exponent bits all set and a non-zero mantissa; bytes are little-endian
           (TRY_CAST('0x' || substr(hex(value), 17, 2) AS INT) & 127 = 127 AND TRY_CAST('0x' || substr(hex(value), 15, 2) AS INT) >= 128
             AND (TRY_CAST('0x' || substr(hex(value), 15, 2) AS INT) & 127) + TRY_CAST('0x' || substr(hex(value), 13, 2) AS INT)
                 + TRY_CAST('0x' || substr(hex(value), 11, 2) AS INT) > 0) AS x_nan,
           (TRY_CAST('0x' || substr(hex(value), 25, 2) AS INT) & 127 = 127 AND TRY_CAST('0x' || substr(hex(value), 23, 2) AS INT) >= 128
             AND (TRY_CAST('0x' || substr(hex(value), 23, 2) AS INT) & 127) + TRY_CAST('0x' || substr(hex(value), 21, 2) AS INT)
                 + TRY_CAST('0x' || substr(hex(value), 19, 2) AS INT) > 0) AS y_nan
    FROM checked c
)
SELECT x.partition,
       sum(n) AS records, count(*) AS "distinct",
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'null_key') AS null_key,
       count(*) FILTER (WHERE reason = 'null_value') AS null_value,
       count(*) FILTER (WHERE reason = 'bad_length') AS bad_length,
       count(*) FILTER (WHERE reason = 'bad_magic') AS bad_magic,
       count(*) FILTER (WHERE reason = 'unknown_schema') AS unknown_schema,
       count(*) FILTER (WHERE reason IS NULL AND (x_nan OR y_nan)) AS nan_poses
FROM xy x JOIN copies USING (topic, partition, "offset")
GROUP BY x.partition
