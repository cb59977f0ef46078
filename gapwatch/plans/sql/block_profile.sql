WITH p AS (SELECT DISTINCT scene, seq FROM pose_log WHERE scene IS NOT NULL AND seq IS NOT NULL),
b AS (
    SELECT scene, CAST(floor(seq / 1048576.0) AS BIGINT) AS block, count(*) AS n, min(seq) AS lo, max(seq) AS hi
    FROM p GROUP BY ALL
)
SELECT scene, sum(n) AS poses, min(lo) AS min_seq, max(hi) AS max_seq, count(*) AS blocks, max(n) AS largest_block
FROM b GROUP BY scene
