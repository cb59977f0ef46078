"""Parity of recorded commands, on small logs made up for these tests, and the bridge
from JSON envelopes to framed poses."""

import os
import struct

import numpy as np

from gapwatch.functions.binary import float32_hex
from gapwatch.operators.audits import command_parity
from gapwatch.plans import sql

LOG = "topic string, partition int, offset bigint, key string, value binary"


def log(spark, partition, entries):
    rows = [("t", partition, offset, key, value) for offset, key, value in entries]
    return spark.createDataFrame(rows, LOG)


def test_parity_of_equal_shorter_and_differing_logs(spark):
    a, b = bytearray(b"a"), bytearray(b"b")
    full = [(1, "r1", a), (5, "r2", b), (9, "r1", a)]
    expected = log(spark, 1, full).union(log(spark, 2, full)).union(log(spark, 3, full)).union(log(spark, 4, full))
    recorded = (
        log(spark, 1, [(10, "r1", a), (11, "r2", b), (12, "r1", a), (12, "r1", a)])  # the last one redelivered
        .union(log(spark, 2, full[:2]))
        .union(log(spark, 3, [(1, "r1", a), (5, None, b), (9, "r1", a)]))
        .union(log(spark, 5, full[:1]))
    )
    for span in (2, 1 << 20):
        rows = {r.partition: tuple(r)[2:] for r in command_parity(expected, recorded, span).collect()}
        assert rows == {
            1: (3, 3, 3, None, None),
            2: (3, 2, 2, 9, None),
            3: (3, 3, 1, 5, 5),
            4: (3, 0, 0, 1, None),
            5: (0, 1, 0, None, 1),
        }


def test_float_bytes_are_exact(spark):
    edges = [0.0, -0.0, 1.0, -1.5, 0.1, 1e-45, -1e-40, 2.0**-126, 3.4028234663852886e38, np.inf, -np.inf, np.nan, 1e300]
    powers = [s * 2.0**e * m for e in range(-149, 128) for s, m in ((1, 1), (-1, 1 - 2**-24), (1, 1 + 2**-23))]
    random = np.random.default_rng(7).integers(0, 1 << 32, 2000, np.uint64).astype(np.uint32).view(np.float32)
    values = edges + powers + [float(v) for v in random if not np.isnan(v)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", float32_hex("v").alias("h")).collect()
    with np.errstate(over="ignore"):
        wrong = [(r.v, r.h) for r in rows if r.h != struct.pack("<f", np.float32(r.v)).hex().upper()]
    assert not wrong, wrong[:5]
