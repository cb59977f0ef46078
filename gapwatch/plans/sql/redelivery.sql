WITH r AS (
    SELECT topic, partition, "offset" FROM pose_records
    UNION ALL SELECT topic, partition, "offset" FROM pose_messages
    UNION ALL SELECT topic, partition, "offset" FROM command_records
),
per_offset AS (SELECT topic, partition, "offset", count(*) AS copies FROM r GROUP BY ALL)
SELECT topic, partition, sum(copies) AS records, count(*) AS offsets,
       sum(copies) - count(*) AS redelivered, max(copies) AS max_copies,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps
FROM per_offset GROUP BY topic, partition
