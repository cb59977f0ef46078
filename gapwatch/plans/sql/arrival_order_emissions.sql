WITH m AS (
    SELECT *, coalesce(ts < lag(ts) OVER (PARTITION BY scene ORDER BY seq), false) AS late FROM monitored
)
SELECT scene, seq, key, distance, ts, late, 'movement' AS kind, command AS value FROM m WHERE command IS NOT NULL
UNION ALL
SELECT scene, seq, key, distance, ts, late, 'color' AS kind, color AS value FROM m WHERE color IS NOT NULL
