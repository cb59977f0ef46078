WITH colors AS (
    SELECT scene, seq, key, ts, color,
           lead(seq) OVER w AS next_seq, lead(key) OVER w AS next_key,
           lead(ts) OVER w AS next_ts, lead(color) OVER w AS next_color
    FROM monitored WHERE color IS NOT NULL
    WINDOW w AS (PARTITION BY scene ORDER BY seq)
)
SELECT c.scene, c.seq AS red_seq, c.key AS red_key, c.ts AS red_ts,
       c.next_seq AS clear_seq, c.next_key AS clear_key, c.next_ts AS clear_ts, c.next_color AS clear_color,
       (SELECT count(*) FROM monitored m
         WHERE m.scene = c.scene AND m.seq >= c.seq AND (c.next_seq IS NULL OR m.seq < c.next_seq)) AS poses,
       (epoch_us(c.next_ts) - epoch_us(c.ts)) / 1e6 AS seconds
FROM colors c WHERE c.color = 'red'
