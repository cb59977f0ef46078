WITH heard AS (SELECT DISTINCT scene, seq, ts, key, x, y FROM pose_log WHERE key IS NOT NULL),
gaps AS (
    SELECT *, lead(ts) OVER (PARTITION BY scene, key ORDER BY ts, seq) AS back_ts, (SELECT max(ts) FROM heard) AS latest FROM heard
)
SELECT scene, key, ts AS last_ts, x, y, back_ts FROM gaps WHERE coalesce(back_ts, latest) - ts > INTERVAL 300 SECONDS
