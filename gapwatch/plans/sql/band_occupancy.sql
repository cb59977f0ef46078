SELECT scene, band, count(*) AS poses,
       count(*) / sum(count(*)) OVER (PARTITION BY scene) AS share
FROM monitored GROUP BY scene, band
