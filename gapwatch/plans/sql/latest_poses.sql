SELECT scene, key, seq, ts, x, y, theta, linear_velocity, angular_velocity
FROM (SELECT DISTINCT * FROM pose_log)
QUALIFY row_number() OVER (PARTITION BY scene, key ORDER BY seq DESC) = 1
