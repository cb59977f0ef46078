SELECT scene, seq, key, distance, command FROM monitored WHERE command IS NOT NULL
