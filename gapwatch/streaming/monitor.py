"""Stream forms of the monitor's companions.

The runners in ``gapwatch.plans.stream_jobs`` attach sinks and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_pose_updates(poses: DataFrame) -> DataFrame:
    """Running latest pose per (scene, key); emit in update mode."""
    newest = F.max(F.struct(F.col("seq").alias("seq"), F.col("ts").alias("ts"), "x", "y")).alias("_p")
    return poses.groupBy("scene", "key").agg(newest).select(
        "scene", "key", F.col("_p.seq").alias("seq"), F.col("_p.ts").alias("ts"), F.col("_p.x").alias("x"), F.col("_p.y").alias("y")
    )


def pose_rate(poses: DataFrame, width: str = "1 minute") -> DataFrame:
    """Poses per scene in tumbling windows of their own time stamps."""
    return (
        poses.groupBy("scene", F.window("ts", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("poses"))
        .select("scene", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "poses")
    )
