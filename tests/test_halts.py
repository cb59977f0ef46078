"""Halts of robots whose poses are odd: received twice, without coordinates, or none at all."""

import datetime as dt

import pytest

from gapwatch.operators.peers import measure
from gapwatch.operators.reports import stop_compliance
from gapwatch.operators.transitions import decide
from gapwatch.schemas import POSE_SCHEMA

NOW = dt.datetime(2026, 5, 4)
NAN = float("nan")

# Made-up poses of one scene: key, x, y; their seq counts from 1.
PLACES = [
    ("a", 0.0, 0.0),
    ("b", 1.0, 0.0),  # b is stopped
    ("a", 9.0, 0.0),  # the scene resumes, but a is told
    ("b", None, 0.0),
    ("b", 9.0, 1.0),  # b is stopped once more
    ("b", 9.0, 2.0),
    ("b", NAN, 2.0),
    (None, 9.0, 2.0),
    ("b", 9.0, 5.0),  # b is released
    ("a", 9.0, 4.0),  # a is stopped
    ("b", 0.0, 0.0),  # b is told, a is left standing
]


def halts(spark, rows, span):
    found = stop_compliance(decide(measure(spark.createDataFrame(rows, POSE_SCHEMA), span)))
    columns = ["scene", "key", "stop_seq", "release_seq", "missed_circles", "poses", "moved"]
    return sorted(tuple(r) for r in found.select(*columns).collect())


@pytest.mark.parametrize("span", [1, 4, 1 << 20])
def test_odd_poses(spark, span):
    rows = [(1, i, NOW, key, x, y, 0.0, 0.0, 0.0) for i, (key, x, y) in enumerate(PLACES, 1)]
    rows += [(None, 1, NOW, "a", 0.0, 0.0, 0.0, 0.0, 0.0), (1, None, NOW, "b", 0.0, 0.0, 0.0, 0.0, 0.0)]
    assert halts(spark, rows + rows, span) == [(1, "a", 10, None, 1, 1, 0.0), (1, "b", 2, 9, 1, 6, 1.0)]


def test_no_poses(spark):
    assert halts(spark, [], 4) == []
