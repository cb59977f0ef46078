"""Peer selection and the peer as-of lookup: the monitor's only join.

A pose is measured against its peer: the byte-wise smallest key, other than
its own, with a pose earlier in the scene, taken at its latest earlier pose
however old.  That peer is always the smallest or the second-smallest key
seen so far, so a scene's whole lookup state is the two smallest keys with
their latest poses.  This pair folds associatively: the two smallest keys of
a union are among the two smallest of each part, and for a key in both the
later pose wins.  So each block computes its part with window minima over
structs, and the part from all earlier blocks arrives as one carry row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.config import DEFAULT_BLOCK_SPAN
from gapwatch.functions.geometry import no_peer_distance, planar_distance
from gapwatch.operators.blocks import BLOCK, before, drop_copies, earlier_blocks, with_blocks
from gapwatch.schemas import POSE_COLUMNS


def pose_entry() -> Column:
    """A pose as a struct that orders by key (bytes), then latest first.

    The minimum over a set of these is the smallest key at its latest pose.
    """
    return F.struct(
        F.col("key").alias("k"),
        (-F.col("seq")).alias("n"),
        F.col("seq").alias("s"),
        F.col("x").alias("x"),
        F.col("y").alias("y"),
        F.col("ts").alias("t"),
    )


def _smallest_other(head: Column, candidates: list[Column]) -> Column:
    """The smallest candidate whose key differs from ``head``'s (latest pose on ties)."""
    return F.least(*[F.when(c["k"] != head["k"], c) for c in candidates])


def _block_carry(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per block: the two smallest keys with their latest poses over all
    earlier blocks of the group (c1, c2)."""
    # Fixed-width aggregates run as a partial hash aggregation.
    per_key = rows.groupBy(*keys, BLOCK, "key").agg(
        F.max("seq").alias("s"),
        F.max_by("x", "seq").alias("x"),
        F.max_by("y", "seq").alias("y"),
        F.max_by("ts", "seq").alias("ts"),
    )
    per_key = per_key.select(
        *keys,
        BLOCK,
        "key",
        F.struct(
            F.col("key").alias("k"), (-F.col("s")).alias("n"), F.col("s").alias("s"), "x", "y", F.col("ts").alias("t")
        ).alias("p"),
    )
    by_key = Window.partitionBy(*keys, BLOCK).orderBy("key")
    tops = (
        per_key.withColumn("_r", F.row_number().over(by_key))
        .where(F.col("_r") <= 2)
        .groupBy(*keys, BLOCK)
        .agg(F.min("p").alias("t1"), F.max("p").alias("_t2"), F.count(F.lit(1)).alias("_nk"))
        .withColumn("t2", F.when(F.col("_nk") == 2, F.col("_t2")))
    )
    wb = earlier_blocks(keys)
    tops = tops.withColumn("c1", F.min("t1").over(wb))
    # Second-smallest key after this block, merged from the carry and the block.
    head = F.least(F.col("c1"), F.col("t1"))
    tops = tops.withColumn("_second", _smallest_other(head, [F.col("c1"), F.col("t1"), F.col("t2")]))
    tops = tops.withColumn("c2", F.min("_second").over(wb))
    return tops.select(*keys, BLOCK, "c1", "c2")


def measure(poses: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN, keys=("scene",), extra=()) -> DataFrame:
    """Attach to every distinct pose its peer and the distance to it.

    Input: the canonical pose columns (copies allowed; poses without key or
    seq are left out).  Output: one row per
    (scene, seq) with the pose columns, ``block``, ``peer_key``, ``peer_seq``,
    ``peer_x``, ``peer_y``, ``peer_ts`` (null without peer) and ``distance``
    (float32; the largest float32 without peer; NaN for NaN coordinates).
    Rows stay hash-partitioned by (scene, block) for the operators after it.
    ``extra`` names more columns to keep.
    """
    keys = list(keys)
    # A pose without a robot name cannot take part in peer selection.
    named = poses.select(*POSE_COLUMNS, *extra).where(F.col("key").isNotNull())
    rows = with_blocks(named, keys, block_span)
    carry = _block_carry(rows, keys)
    rows = rows.withColumn("_me", pose_entry())

    rows = drop_copies(rows, keys)
    prev = before(keys)
    rows = rows.withColumn("_lh", F.min("_me").over(prev))
    rows = rows.withColumn(
        "_lr",
        F.min(F.when(F.col("key") != F.col("_lh.k"), F.greatest(F.col("_me"), F.col("_lh")))).over(prev),
    )
    rows = rows.join(carry, [*keys, BLOCK], "left")

    head = F.least(F.col("c1"), F.col("_lh"))
    runner = _smallest_other(head, [F.col("c1"), F.col("c2"), F.col("_lh"), F.col("_lr")])
    peer = F.when(head["k"] != F.col("key"), head).otherwise(runner)
    rows = rows.withColumn("_peer", peer)
    distance = F.when(F.col("_peer").isNull(), no_peer_distance()).otherwise(
        planar_distance("x", "y", F.col("_peer.x"), F.col("_peer.y"))
    )
    return rows.select(
        *POSE_COLUMNS,
        *extra,
        BLOCK,
        F.col("_peer.k").alias("peer_key"),
        F.col("_peer.s").alias("peer_seq"),
        F.col("_peer.x").alias("peer_x"),
        F.col("_peer.y").alias("peer_y"),
        F.col("_peer.t").alias("peer_ts"),
        distance.alias("distance"),
    )
