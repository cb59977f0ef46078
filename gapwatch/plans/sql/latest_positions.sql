SELECT scene, key, seq, ts, x, y
FROM (SELECT DISTINCT scene, seq, ts, key, x, y FROM pose_log)
QUALIFY row_number() OVER (PARTITION BY scene, key ORDER BY seq DESC) = 1
