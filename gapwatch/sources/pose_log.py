"""The pose log: typed poses, one row per received pose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.schemas import POSE_COLUMNS, POSE_SCHEMA


def read_poses(spark: SparkSession, path: str, distinct: bool = False) -> DataFrame:
    """Read a pose table with the canonical schema, projected to its columns.

    Redelivered poses are exact copies sharing (scene, seq).  ``distinct``
    collapses them here; the monitor operators collapse them themselves in
    the same shuffle they need anyway, so they take the raw table.
    """
    df = spark.read.schema(POSE_SCHEMA).parquet(path).select(*POSE_COLUMNS)
    return distinct_poses(df) if distinct else df


def stream_poses(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of pose files as a stream with the canonical schema."""
    reader = spark.readStream.schema(POSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*POSE_COLUMNS)


def distinct_poses(df: DataFrame) -> DataFrame:
    """One row per (scene, seq); copies are identical, so any one is kept."""
    return df.dropDuplicates(["scene", "seq"])
