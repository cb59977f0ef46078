"""Delivery and data-quality audits of raw broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.config import DEFAULT_BLOCK_SPAN, MOVEMENT_COMMANDS, STATUS_COLORS
from gapwatch.functions.binary import le_float32
from gapwatch.operators.blocks import drop_copies, running_total, with_blocks, with_previous
from gapwatch.operators.ingest import schema_id, with_frame_check

_RECORD_KEY = ["topic", "partition", "offset"]


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def redelivery(records: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, redelivered rows, the
    most copies of one offset, the offset range and the offsets missing in it."""
    per_offset = records.groupBy(*_RECORD_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.sum("_copies").cast("long").alias("records"),
            F.count(F.lit(1)).alias("offsets"),
            F.max("_copies").cast("long").alias("max_copies"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "offsets",
            (F.col("records") - F.col("offsets")).alias("redelivered"),
            "max_copies",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("offsets")).alias("gaps"),
        )
    )


def ingest_quality(records: DataFrame, known_ids) -> DataFrame:
    """Per partition of raw pose records: rows, distinct records, accepted,
    rejects by first failing reason, and accepted poses with NaN x or y."""
    distinct = (
        records.groupBy(*_RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("key").alias("key"), F.first("value").alias("value"))
    )
    checked = with_frame_check(distinct, known_ids)
    accepted = F.col("reason").isNull()
    nan_xy = F.isnan(le_float32("value", 6)) | F.isnan(le_float32("value", 10))
    reasons = ["null_key", "null_value", "bad_length", "bad_magic", "unknown_schema"]
    return checked.groupBy("partition").agg(
        F.sum("_copies").cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct"),
        _count_if(accepted).alias("accepted"),
        *[_count_if(F.col("reason") == r).alias(r) for r in reasons],
        _count_if(accepted & nan_xy).alias("nan_poses"),
    )


def schema_usage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Per schema id found in framed values: records, and its registered
    subject and version (null when unknown)."""
    ids = (
        records.where(F.col("value").isNotNull() & (F.length("value") >= 5))
        .dropDuplicates(_RECORD_KEY)
        .groupBy(schema_id("value").alias("schema_id"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    reg = registry.select(F.col("schema_id").cast("long").alias("schema_id"), "subject", "version")
    return ids.join(reg, "schema_id", "left").select("schema_id", "records", "subject", "version")


_LOG = ["topic", "partition"]


def repeated_commands(decoded: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Decoded commands and colours of the same kind as the record before them
    in their partition, which a monitor that keeps its state never sends.

    Other and invalid records are never reported, but do part two equal ones.
    """
    rows = decoded.select(*_LOG, F.col("offset").alias("seq"), "timestamp", "key", "kind")
    rows = drop_copies(with_blocks(rows, _LOG, block_span), _LOG)
    rows = with_previous(rows, _LOG, {"_prev": F.struct("kind", "seq", "timestamp", "key")})
    sent = F.col("kind").isin([*MOVEMENT_COMMANDS, *STATUS_COLORS])
    return rows.where(sent & (F.col("kind") == F.col("_prev.kind"))).select(
        *_LOG,
        F.col("seq").alias("offset"),
        "timestamp",
        "key",
        "kind",
        F.col("_prev.seq").alias("prev_offset"),
        F.col("_prev.timestamp").alias("prev_timestamp"),
        F.col("_prev.key").alias("prev_key"),
    )


def command_parity(expected: DataFrame, recorded: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Per topic and partition, how many records agree before the first that
    does not, and where that is on both sides.

    Both sides have (topic, partition, offset, key, value).  The n-th record of
    one is compared with the n-th of the other: they agree if key and value are
    equal byte for byte.  Offsets are null where a side has ended.
    """

    def numbered(records: DataFrame, side: str) -> DataFrame:
        rows = records.select(
            *_LOG, F.col("offset").alias("seq"), F.col("key").cast("binary").alias(f"{side}_key"), F.col("value").alias(f"{side}_value")
        )
        rows = drop_copies(with_blocks(rows, _LOG, block_span), _LOG)
        return running_total(rows, _LOG, {"n": F.lit(1)}).withColumnRenamed("seq", f"{side}_offset").drop("block")

    both = numbered(expected, "pose").join(numbered(recorded, "command"), [*_LOG, "n"], "full")
    same = (F.col("pose_key") == F.col("command_key")) & (F.col("pose_value") == F.col("command_value"))
    apart = F.when(~F.coalesce(same, F.lit(False)), F.col("n"))
    return both.groupBy(*_LOG).agg(
        F.count("pose_offset").alias("expected"),
        F.count("command_offset").alias("recorded"),
        F.coalesce(F.min(apart) - 1, F.count("pose_offset")).alias("agreeing"),
        F.min_by("pose_offset", apart).alias("pose_offset"),
        F.min_by("command_offset", apart).alias("command_offset"),
    )
