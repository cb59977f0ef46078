SELECT scene, seq, key, peer_key, peer_seq, peer_x, peer_y FROM monitored
