SELECT scene, count(*) AS poses, count(DISTINCT key) AS robots,
       count(*) FILTER (WHERE peer_key IS NULL) AS no_peer,
       count(*) FILTER (WHERE command = 'stop') AS stops,
       count(*) FILTER (WHERE command = 'circle') AS circles,
       count(*) FILTER (WHERE color IS NOT NULL) AS colors,
       count(*) FILTER (WHERE band = 'red') AS red_poses,
       min(distance) FILTER (WHERE peer_key IS NOT NULL AND NOT isnan(distance)) AS min_distance,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM monitored GROUP BY scene
