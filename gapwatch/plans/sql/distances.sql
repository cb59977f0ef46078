SELECT scene, seq, key, distance FROM monitored
