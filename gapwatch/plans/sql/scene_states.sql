WITH keys AS (SELECT DISTINCT scene, key FROM monitored),
ranked AS (SELECT scene, key, row_number() OVER (PARTITION BY scene ORDER BY key) AS r FROM keys),
last AS (SELECT scene, seq AS last_seq, stopped, band FROM monitored
         QUALIFY row_number() OVER (PARTITION BY scene ORDER BY seq DESC) = 1)
SELECT l.scene, l.last_seq,
       (SELECT count(*) FROM keys k WHERE k.scene = l.scene) AS robots,
       (SELECT key FROM ranked r WHERE r.scene = l.scene AND r.r = 1) AS first_key,
       (SELECT key FROM ranked r WHERE r.scene = l.scene AND r.r = 2) AS second_key,
       l.stopped, l.band
FROM last l
