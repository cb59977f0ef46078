SELECT scene, least(key, peer_key) AS key_a, greatest(key, peer_key) AS key_b,
       count(*) AS measurements,
       count(*) FILTER (WHERE NOT isnan(distance) AND distance < 3) AS close,
       min(distance) FILTER (WHERE NOT isnan(distance)) AS min_distance
FROM monitored WHERE peer_key IS NOT NULL GROUP BY ALL
