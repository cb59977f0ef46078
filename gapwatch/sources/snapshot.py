"""A versioned table of each robot's latest pose, kept in hash buckets.

A merge rewrites only the buckets that hold robots of its batch.  Each version
has a manifest that names, per bucket, the version whose files hold it; it is
written last, so a failed merge leaves the previous version as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.operators.latest import LATEST_COLUMNS, latest_pose, merge_latest
from gapwatch.schemas import POSE_SCHEMA
from gapwatch.session import stored

#: Buckets of a new snapshot; each is written by one task, so choose more of them
#: for more than some tens of millions of robots.
BUCKETS = 64

SNAPSHOT_SCHEMA = T.StructType([POSE_SCHEMA[c] for c in LATEST_COLUMNS])
MANIFEST_SCHEMA = "bucket int, version int"


def manifest(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    """The version that holds each bucket's files; one small row per bucket.

    Buckets without robots have version -1.
    """
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/v={version}/manifest").collect()
    return {r.bucket: r.version for r in rows}


def _buckets(spark: SparkSession, folder: str, places: dict[int, int]) -> DataFrame:
    paths = [f"{folder}/v={version}/poses/bucket={bucket}" for bucket, version in places.items() if version >= 0]
    if not paths:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(*paths)


def read_snapshot(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """The latest pose of every robot as of a version."""
    return _buckets(spark, folder, manifest(spark, folder, version))


def merge_snapshot(spark: SparkSession, folder: str, batch: DataFrame, version: int, buckets: int = BUCKETS) -> list[int]:
    """Upsert a batch of poses into version ``version - 1`` and write ``version``.

    Returns the buckets it rewrote.  ``buckets`` counts for version 0, which
    starts from nothing; later versions keep that number.
    """
    places = manifest(spark, folder, version - 1) if version > 0 else dict.fromkeys(range(buckets), -1)
    bucket = F.pmod(F.xxhash64("scene", "key"), F.lit(len(places))).cast("int").alias("bucket")
    # One row per robot, stored because it is read for its buckets and for the merge.
    rows = stored(latest_pose(batch).select(*LATEST_COLUMNS), "snapshot-batch")
    touched = sorted(r.bucket for r in rows.select(bucket).distinct().collect())
    merged = merge_latest(_buckets(spark, folder, {b: places[b] for b in touched}), rows)
    dealt = merged.select(*LATEST_COLUMNS, bucket).repartition("bucket")
    dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/v={version}/poses")
    places |= dict.fromkeys(touched, version)
    table = spark.createDataFrame(list(places.items()), MANIFEST_SCHEMA)
    table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/v={version}/manifest")
    return touched
