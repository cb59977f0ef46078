SELECT scene, seq, key, peer_key, distance FROM monitored WHERE peer_key IS NOT NULL
