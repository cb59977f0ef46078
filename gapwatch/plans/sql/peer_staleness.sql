SELECT scene, seq, key, peer_key, seq - peer_seq AS seq_gap,
       (epoch_us(ts) - epoch_us(peer_ts)) / 1e6 AS age_seconds
FROM monitored WHERE peer_key IS NOT NULL
