"""Robots that fall silent, kept right however late their poses come.

What counts is when a robot was heard, by its own time stamps.  Its poses form
presences: stretches without a gap above the limit.  A presence is told by its
first time and its last pose, and presences merge in any order, with repeats or
without, so a late pose shortens, splits or cancels a silence by itself.  The
silences are the gaps between a robot's presences, and the time since the last
one, measured by the latest stamp of the whole fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds between two poses that are no silence yet.
SILENCE_LIMIT = 300

PRESENCE_SCHEMA = (
    "scene bigint, key string, first_ts timestamp, last struct<ts: timestamp, seq: bigint, x: float, y: float>, batch_id bigint"
)
ROBOT = ["scene", "key"]


def presences(poses: DataFrame, limit: int = SILENCE_LIMIT) -> DataFrame:
    """Short presences of each robot: its poses within one stretch of ``limit`` seconds.

    They come from a partial aggregation, so a robot's poses never meet in one
    task.  Poses without scene, key or time are left out.
    """
    stretch = F.floor(F.unix_micros("ts") / F.lit(limit * 1_000_000))
    placed = poses.where("scene is not null and key is not null and ts is not null")
    last = F.max(F.struct("ts", "seq", "x", "y")).alias("last")
    return placed.groupBy(*ROBOT, stretch.alias("_stretch")).agg(F.min("ts").alias("first_ts"), last).drop("_stretch")


def merge_presences(parts: DataFrame, limit: int = SILENCE_LIMIT) -> DataFrame:
    """Join the presences of each robot that no silence parts."""
    order = Window.partitionBy(*ROBOT).orderBy("first_ts", "last")
    heard = F.max("last.ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = heard.isNull() | (F.unix_micros("first_ts") - F.unix_micros(heard) > limit * 1_000_000)
    numbered = parts.withColumn("_new", new.cast("int")).withColumn("_part", F.sum("_new").over(order))
    return numbered.groupBy(*ROBOT, "_part").agg(F.min("first_ts").alias("first_ts"), F.max("last").alias("last")).drop("_part")


def silences(merged: DataFrame, limit: int = SILENCE_LIMIT) -> DataFrame:
    """One row per silence: the last pose before it, and ``back_ts``, the time of the
    pose that ended it (null if none has)."""
    back = F.lead("first_ts").over(Window.partitionBy(*ROBOT).orderBy("first_ts"))
    now = merged.agg(F.max(F.unix_micros("last.ts"))).first()[0]
    open_for = F.lit(now).cast("long") - F.unix_micros("last.ts")
    found = merged.withColumn("back_ts", back).where(F.col("back_ts").isNotNull() | (open_for > limit * 1_000_000))
    return found.select(*ROBOT, F.col("last.ts").alias("last_ts"), "last.x", "last.y", "back_ts")


def alarm_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What a batch changes about the alarms: each silence that is ``raised``,
    ``ended`` (or its end corrected), or ``withdrawn`` because of a late pose."""
    known = before.select(*ROBOT, "last_ts", F.struct("x", "y", "back_ts").alias("_before"))
    both = now.withColumn("_now", F.struct("x", "y", "back_ts")).join(known, [*ROBOT, "last_ts"], "full")
    change = (
        F.when(F.col("_before").isNull(), "raised")
        .when(F.col("_now").isNull(), "withdrawn")
        .when(~F.col("_now").eqNullSafe(F.col("_before")), "ended")
    )
    return both.withColumn("change", change).where("change is not null").drop("_before", "_now")
