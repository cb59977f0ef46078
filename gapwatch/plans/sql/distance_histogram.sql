SELECT 0.5 * floor(CAST(distance AS DOUBLE) / 0.5) AS bin, count(*) AS poses
FROM monitored WHERE peer_key IS NOT NULL AND NOT isnan(distance) GROUP BY ALL
