"""Last-write-wins pose per robot, in batch and as a mergeable snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.schemas import POSE_FIELDS

LATEST_COLUMNS = ["scene", "key", "seq", "ts", *POSE_FIELDS]


def latest_pose(poses: DataFrame) -> DataFrame:
    """One row per (scene, key): the pose with the highest seq.

    Partial aggregation keeps one row per robot per input partition before
    the shuffle, so the shuffle is tiny.  Each column is of fixed width, which
    lets Spark hash instead of sort; copies of a pose are equal.
    """
    return poses.groupBy("scene", "key").agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in ["ts", *POSE_FIELDS]]
    )


def merge_latest(snapshot: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of poses into a snapshot of latest poses.

    A row replaces the stored one only with a higher seq, so batches may come
    in any order and merging one twice changes nothing.
    """
    rows = batch.select(*LATEST_COLUMNS)
    if snapshot is not None:
        rows = snapshot.select(*LATEST_COLUMNS).unionByName(rows)
    return latest_pose(rows)
