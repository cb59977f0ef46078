WITH robots AS (SELECT DISTINCT scene, key FROM monitored),
pairs AS (
    SELECT m.scene, m.seq, m.key, m.x, m.y, r.key AS other
    FROM monitored m JOIN robots r ON r.scene = m.scene AND r.key <> m.key
),
found AS (
    SELECT p.*, CAST(sqrt(CAST(q.x - p.x AS DOUBLE) * CAST(q.x - p.x AS DOUBLE)
                        + CAST(q.y - p.y AS DOUBLE) * CAST(q.y - p.y AS DOUBLE)) AS FLOAT) AS d
    FROM pairs p ASOF JOIN monitored q ON q.scene = p.scene AND q.key = p.other AND p.seq > q.seq
),
judged AS (
    SELECT scene, seq, any_value(key) AS key,
           CASE WHEN bool_or(NOT isnan(d) AND d < 3) THEN 'stop' WHEN bool_and(NOT isnan(d) AND d > 3) THEN 'circle' END AS wanted,
           min({'d': d, 'k': other}) FILTER (NOT isnan(d)) AS nearest
    FROM found GROUP BY scene, seq
),
told AS (
    SELECT *, coalesce(lag(wanted) OVER (PARTITION BY scene, key ORDER BY seq), 'circle') AS before
    FROM judged WHERE wanted IS NOT NULL
)
SELECT scene, seq, key, wanted AS command, nearest.k AS nearest_key, nearest.d AS distance FROM told WHERE wanted <> before
