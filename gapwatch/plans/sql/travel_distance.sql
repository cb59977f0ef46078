WITH p AS (SELECT DISTINCT scene, seq, key, x, y FROM pose_log),
steps AS (
    SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py
    FROM p WINDOW w AS (PARTITION BY scene, key ORDER BY seq)
)
SELECT scene, key, count(*) AS poses,
       coalesce(sum(sqrt((CAST(x AS DOUBLE) - px) * (CAST(x AS DOUBLE) - px) + (CAST(y AS DOUBLE) - py) * (CAST(y AS DOUBLE) - py)))
                FILTER (WHERE px IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(px) AND NOT isnan(py)), 0.0) AS path_length,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM steps GROUP BY scene, key
