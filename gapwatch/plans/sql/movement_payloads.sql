SELECT scene, seq, key, command,
       CASE command WHEN 'circle' THEN 1.0 ELSE 0.0 END AS linear_x,
       0.0 AS linear_y, 0.0 AS linear_z, 0.0 AS angular_x, 0.0 AS angular_y,
       CASE command WHEN 'circle' THEN 1.0 ELSE 0.0 END AS angular_z
FROM monitored WHERE command IS NOT NULL
