SELECT scene, seq, key, distance FROM monitored WHERE peer_key IS NULL
