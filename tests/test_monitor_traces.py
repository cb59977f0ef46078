"""Golden traces of the monitor, run in batch at several block spans so that
the carry between blocks is exercised as much as the windows inside one."""

import math
import random

import numpy as np
import pytest

from gapwatch.operators.peers import measure
from gapwatch.operators.transitions import decide
from gapwatch.schemas import POSE_SCHEMA
from tests.model import MAX, model_monitor, pose_rows

NAN = float("nan")

# Each trace: (seq, key, x, y, expected distance, command, color); None = nothing emitted.
F1 = [
    (0, "robot-1", 10, 10, MAX, None, "green"),
    (1, "robot-2", 20, 20, 14.142136, None, None),
    (2, "robot-1", 10, 10, 14.142136, None, None),
    (3, "robot-2", 10, 11.5, 1.5, "stop", "red"),
    (4, "robot-1", 10, 10, 1.5, None, None),
    (5, "robot-2", 10, 10.5, 0.5, None, None),
    (6, "robot-1", 10, 10, 0.5, None, None),
    (7, "robot-2", 20, 20, 14.142136, "circle", "green"),
    (8, "robot-1", 10, 10, 14.142136, None, None),
    (9, "robot-2", 10, 11.5, 1.5, "stop", "red"),
    (10, "robot-1", 10, 10, 1.5, None, None),
    (11, "robot-2", 10, 10.5, 0.5, None, None),
    (12, "robot-1", 10, 10, 0.5, None, None),
    (13, "robot-2", 20, 20, 14.142136, "circle", "green"),
    (14, "robot-1", 10, 10, 14.142136, None, None),
    (15, "robot-2", 10, 11.5, 1.5, "stop", "red"),
    (16, "robot-1", 10, 10, 1.5, None, None),
    (17, "robot-2", 10, 10.5, 0.5, None, None),
]
F2 = [(0, "klaus", 2, 3, MAX, None, "green"), (1, "dieter", 4, 4, 2.236068, "stop", "red")]
F3 = [
    (0, "a", 0, 0, MAX, None, "green"),
    (1, "b", 4, 0, 4, None, None),
    (2, "b", 3.5, 0, 3.5, None, "yellow"),
    (3, "b", 3, 0, 3, None, None),
    (4, "b", 2.5, 0, 2.5, "stop", "red"),
    (5, "b", 3, 0, 3, None, "yellow"),
    (6, "b", 3.5, 0, 3.5, "circle", None),
    (7, "b", 4, 0, 4, None, "green"),
]
F4 = [
    (0, "a", 0, 0, MAX, None, "green"),
    (1, "b", 1, 0, 1, "stop", "red"),
    (2, "b", NAN, 0, NAN, None, "green"),
    (3, "b", 1, 0, 1, None, "red"),
    (4, "b", 5, 0, 5, "circle", "green"),
]
F5 = [(0, "a", 0, 0, MAX, None, "green"), (1, "b", 1, 0, 1, "stop", "red"), (2, "a", 9, 0, 8, "circle", "green")]
F6 = [
    (0, "robot-2", 0, 0, MAX, None, "green"),
    (1, "robot-10", 9, 0, 9, None, None),
    (2, "robot-3", 1, 0, 8, None, None),
    (3, "robot-10", 2, 0, 2, "stop", "red"),
    (4, "robot-3", 8, 0, 6, "circle", "green"),
]
F7 = [(0, "a", 1.1, 0, MAX, None, "green"), (1, "b", 4.1, 0, 3, None, "yellow")]

TRACES = {"F1": F1, "F2": F2, "F3": F3, "F4": F4, "F5": F5, "F6": F6, "F7": F7}


def run_monitor(spark, rows, span):
    df = spark.createDataFrame(rows, POSE_SCHEMA)
    out = decide(measure(df, block_span=span)).select("scene", "seq", "key", "peer_key", "distance", "command", "color")
    return sorted(out.collect(), key=lambda r: (r.scene, r.seq))


def same_float(a, b):
    if math.isnan(b):
        return math.isnan(a)
    return float(np.float32(a)) == float(np.float32(b))


@pytest.mark.parametrize("name", sorted(TRACES))
@pytest.mark.parametrize("span", [1, 2, 3, 1 << 20])
def test_golden_trace(spark, name, span):
    trace = TRACES[name]
    got = run_monitor(spark, pose_rows([t[:4] for t in trace]), span)
    assert len(got) == len(trace)
    for row, (seq, key, _x, _y, dist, command, color) in zip(got, trace):
        assert row.seq == seq and row.key == key
        assert same_float(row.distance, dist), (seq, row.distance, dist)
        assert row.command == command, seq
        assert row.color == color, seq


def random_scene_rows(seed, n_scenes=6, n=120):
    """Made-up scenes with odd keys, grid positions, NaN and copies."""
    rnd = random.Random(seed)
    keys = ["robot-1", "robot-10", "robot-2", "Robot-2", "robot-2 ", "rover-ø", "z" * 160, "a"]
    rows = []
    for scene in range(n_scenes):
        ks = rnd.sample(keys, rnd.randint(1, 6))
        seq = rnd.randint(0, 5)
        for _ in range(n):
            seq += rnd.choice([1, 1, 1, 2, 5])
            x = rnd.choice([rnd.uniform(0, 11), round(rnd.uniform(0, 11) * 2) / 2, float("nan") if rnd.random() < 0.03 else 1.0])
            y = round(rnd.uniform(0, 11) * 2) / 2
            rows.append((scene, seq, rnd.choice(ks), x, y))
            if rnd.random() < 0.05:
                rows.append(rows[-1])
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,span", [(1, 1), (2, 4), (3, 7), (4, 64), (5, 1 << 20)])
def test_matches_sequential_model(spark, seed, span):
    raw = random_scene_rows(seed)
    expected = model_monitor(raw)
    rows = [(s, q, pose_rows([(q, k, x, y)], s)[0][2], k, x, y, 0.0, 1.0, 1.0) for s, q, k, x, y in raw]
    got = run_monitor(spark, rows, span)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g.scene, g.seq, g.key) == (e["scene"], e["seq"], e["key"])
        assert g.peer_key == e["peer_key"], (g, e)
        assert same_float(g.distance, e["distance"]), (g, e)
        assert g.command == e["command"], (g, e)
        assert g.color == e["color"], (g, e)
