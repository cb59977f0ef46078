WITH cmds AS (
    SELECT scene, seq, key, ts, command,
           lead(seq) OVER w AS next_seq, lead(key) OVER w AS next_key, lead(ts) OVER w AS next_ts
    FROM monitored WHERE command IS NOT NULL
    WINDOW w AS (PARTITION BY scene ORDER BY seq)
)
SELECT c.scene, c.seq AS stop_seq, c.key AS stop_key, c.ts AS stop_ts,
       c.next_seq AS resume_seq, c.next_key AS resume_key, c.next_ts AS resume_ts,
       (SELECT count(*) FROM monitored m
         WHERE m.scene = c.scene AND m.seq >= c.seq AND (c.next_seq IS NULL OR m.seq < c.next_seq)) AS poses,
       (epoch_us(c.next_ts) - epoch_us(c.ts)) / 1e6 AS seconds
FROM cmds c WHERE c.command = 'stop'
