SELECT scene, seq, key, peer_key FROM monitored
