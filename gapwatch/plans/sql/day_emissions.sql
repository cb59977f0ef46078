SELECT scene, seq, key, distance, 'movement' AS kind, command AS value FROM monitored
 WHERE command IS NOT NULL AND CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-05-06'
UNION ALL
SELECT scene, seq, key, distance, 'color' AS kind, color AS value FROM monitored
 WHERE color IS NOT NULL AND CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-05-06'
