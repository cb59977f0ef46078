SELECT count(*) AS poses,
       count(*) FILTER (WHERE peer_key IS NULL) AS no_peer,
       count(*) FILTER (WHERE command = 'stop') AS stops,
       count(*) FILTER (WHERE command = 'circle') AS circles,
       count(*) FILTER (WHERE color = 'red') AS reds,
       count(*) FILTER (WHERE color = 'yellow') AS yellows,
       count(*) FILTER (WHERE color = 'green') AS greens
FROM monitored
