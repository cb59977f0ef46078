SELECT scene, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS poses
FROM (SELECT DISTINCT scene, seq, ts FROM pose_log) GROUP BY ALL
