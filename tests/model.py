"""A plain sequential model of the monitor, one pose at a time, to test the
distributed operators against."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np

MAX = float(np.float32(3.4028234663852886e38))


def f32(v):
    return float(np.float32(v))


def model_monitor(rows, stop=3.0, warn=4.0):
    """rows: iterable of (scene, seq, key, x, y); copies allowed.

    Returns one dict per distinct pose with peer_key, peer_seq, distance,
    command and color.
    """
    distinct = {}
    for r in rows:
        distinct[(r[0], r[1])] = r
    out = []
    state = {}
    for (scene, seq), (_, _, key, x, y) in sorted(distinct.items()):
        st = state.setdefault(scene, {"poses": {}, "stopped": False, "band": None})
        poses = st["poses"]
        peer = None
        for k in sorted(poses, key=lambda s: s.encode("utf-8")):
            if k != key:
                peer = k
                break
        if peer is None:
            d = MAX
            peer_seq = None
        else:
            px, py, peer_seq = poses[peer]
            dx = float(np.float32(px) - np.float32(x))
            dy = float(np.float32(py) - np.float32(y))
            d = f32(math.sqrt(dx * dx + dy * dy)) if not (math.isnan(dx) or math.isnan(dy)) else float("nan")
        poses[key] = (x, y, seq)
        command = None
        if not math.isnan(d) and d < stop and not st["stopped"]:
            command, st["stopped"] = "stop", True
        elif not math.isnan(d) and d > stop and st["stopped"]:
            command, st["stopped"] = "circle", False
        if not math.isnan(d) and d < stop:
            band = "red"
        elif not math.isnan(d) and d < warn:
            band = "yellow"
        else:
            band = "green"
        color = band if band != st["band"] else None
        st["band"] = band
        out.append(
            dict(scene=scene, seq=seq, key=key, peer_key=peer, peer_seq=peer_seq, distance=d, command=command, color=color)
        )
    return out


BASE_TS = datetime(2026, 5, 4, tzinfo=timezone.utc)


def pose_rows(trace, scene=1):
    """Canonical pose tuples from (seq, key, x, y) rows; theta 0, velocities 1."""
    return [
        (scene, seq, BASE_TS + timedelta(seconds=seq), key, float(x), float(y), 0.0, 1.0, 1.0)
        for seq, key, x, y in trace
    ]
