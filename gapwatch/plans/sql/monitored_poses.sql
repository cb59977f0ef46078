-- Every distinct pose with its peer (smallest other key first seen earlier
-- in the scene), the peer's latest earlier pose, the float32 distance and
-- the monitor's decisions, for stop threshold {stop} and warn threshold {warn}.
WITH p AS (
    SELECT DISTINCT scene, seq, ts, key, x, y FROM pose_log
),
first_seen AS (
    SELECT scene, key, min(seq) AS first_seq FROM p GROUP BY scene, key
),
with_peer AS (
    SELECT p.*,
           (SELECT min(f.key) FROM first_seen f
             WHERE f.scene = p.scene AND f.first_seq < p.seq AND f.key <> p.key) AS peer_key
    FROM p
),
joined AS (
    SELECT a.*, q.seq AS peer_seq, q.x AS peer_x, q.y AS peer_y, q.ts AS peer_ts
    FROM with_peer a
    ASOF LEFT JOIN p q ON q.scene = a.scene AND q.key = a.peer_key AND a.seq > q.seq
),
measured AS (
    SELECT *,
           CASE WHEN peer_key IS NULL THEN CAST(3.4028234663852886e38 AS FLOAT)
                ELSE CAST(sqrt(CAST(peer_x - x AS DOUBLE) * CAST(peer_x - x AS DOUBLE)
                             + CAST(peer_y - y AS DOUBLE) * CAST(peer_y - y AS DOUBLE)) AS FLOAT)
           END AS distance
    FROM joined
),
signals AS (
    SELECT *,
           CASE WHEN NOT isnan(distance) AND distance < {stop} THEN true
                WHEN NOT isnan(distance) AND distance > {stop} THEN false END AS signal,
           CASE WHEN NOT isnan(distance) AND distance < {stop} THEN 'red'
                WHEN NOT isnan(distance) AND distance < {warn} THEN 'yellow'
                ELSE 'green' END AS band
    FROM measured
),
flags AS (
    SELECT *,
           coalesce(last_value(signal IGNORE NULLS) OVER (
               PARTITION BY scene ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS was_stopped,
           lag(band) OVER (PARTITION BY scene ORDER BY seq) AS prev_band
    FROM signals
)
SELECT *,
       coalesce(signal, was_stopped) AS stopped,
       CASE WHEN signal IS NOT NULL AND signal <> was_stopped
            THEN CASE WHEN signal THEN 'stop' ELSE 'circle' END END AS command,
       CASE WHEN prev_band IS NULL OR prev_band <> band THEN band END AS color
FROM flags
