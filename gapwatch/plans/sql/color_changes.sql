SELECT scene, seq, key, distance, color,
       CASE color WHEN 'red' THEN 255 WHEN 'yellow' THEN 250 ELSE 0 END AS r,
       CASE color WHEN 'red' THEN 0 WHEN 'yellow' THEN 250 ELSE 255 END AS g,
       0 AS b
FROM monitored WHERE color IS NOT NULL
