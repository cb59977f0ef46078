WITH robots AS (SELECT DISTINCT scene, key FROM monitored),
pairs AS (
    SELECT m.scene, m.seq, m.key, m.peer_key, m.distance, m.x, m.y, r.key AS other
    FROM monitored m JOIN robots r ON r.scene = m.scene AND r.key <> m.key
    WHERE isnan(m.distance) OR m.distance >= 3
),
found AS (
    SELECT p.*, CAST(sqrt(CAST(q.x - p.x AS DOUBLE) * CAST(q.x - p.x AS DOUBLE)
                        + CAST(q.y - p.y AS DOUBLE) * CAST(q.y - p.y AS DOUBLE)) AS FLOAT) AS d
    FROM pairs p ASOF JOIN monitored q ON q.scene = p.scene AND q.key = p.other AND p.seq > q.seq
)
SELECT scene, seq, any_value(key) AS key, any_value(peer_key) AS peer_key, any_value(distance) AS distance,
       min({'d': d, 'k': other}).k AS nearest_key, min(d) AS nearest_distance, count(*) AS near_robots
FROM found WHERE NOT isnan(d) AND d < 3 GROUP BY scene, seq
