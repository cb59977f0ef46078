SELECT DISTINCT scene, seq, ts, key, x, y, theta, linear_velocity, angular_velocity FROM pose_log
