WITH told AS (
    SELECT scene, key, seq, ts, command, lag(command) OVER (PARTITION BY scene, key ORDER BY seq) AS earlier
    FROM monitored WHERE command IS NOT NULL
),
turns AS (
    SELECT *, lead(seq) OVER w AS release_seq, lead(ts) OVER w AS release_ts
    FROM told WHERE command IS DISTINCT FROM coalesce(earlier, 'circle')
    WINDOW w AS (PARTITION BY scene, key ORDER BY seq)
),
halts AS (SELECT scene, key, seq AS stop_seq, ts AS stop_ts, release_seq, release_ts FROM turns WHERE command = 'stop'),
own AS (
    SELECT scene, key, seq, sqrt(pow(CAST(x AS DOUBLE) - lag(x) OVER w, 2) + pow(CAST(y AS DOUBLE) - lag(y) OVER w, 2)) AS step
    FROM monitored WINDOW w AS (PARTITION BY scene, key ORDER BY seq)
),
missed AS (
    SELECT h.scene, h.stop_seq, count(m.seq) AS missed_circles
    FROM halts h LEFT JOIN monitored m ON m.scene = h.scene AND m.command = 'circle' AND m.key <> h.key
         AND m.seq > h.stop_seq AND (h.release_seq IS NULL OR m.seq < h.release_seq)
    GROUP BY h.scene, h.stop_seq
),
moves AS (
    SELECT h.scene, h.stop_seq, count(*) AS poses,
           coalesce(sum(o.step) FILTER (WHERE o.seq > h.stop_seq AND isfinite(o.step)), 0.0) AS moved
    FROM halts h JOIN own o ON o.scene = h.scene AND o.key = h.key
         AND o.seq >= h.stop_seq AND (h.release_seq IS NULL OR o.seq <= h.release_seq)
    GROUP BY h.scene, h.stop_seq
)
SELECT h.*, missed_circles, poses, moved
FROM halts h JOIN missed USING (scene, stop_seq) JOIN moves USING (scene, stop_seq)
