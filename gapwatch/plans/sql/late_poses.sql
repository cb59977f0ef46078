WITH p AS (SELECT DISTINCT scene, seq, key, ts FROM pose_log),
prev AS (SELECT *, lag(ts) OVER (PARTITION BY scene ORDER BY seq) AS prev_ts FROM p)
SELECT scene, seq, key, ts, prev_ts, (epoch_us(prev_ts) - epoch_us(ts)) / 1e6 AS late_seconds
FROM prev WHERE ts < prev_ts
