SELECT scene, key, count(*) AS poses,
       count(*) FILTER (WHERE command = 'stop') AS stops,
       count(*) FILTER (WHERE command = 'circle') AS circles,
       count(*) FILTER (WHERE color IS NOT NULL) AS colors
FROM monitored GROUP BY scene, key
