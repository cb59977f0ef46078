"""Command and colour records for the broker: keyed by robot, Avro-framed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.config import (
    COLOR_SCHEMA_ID,
    COLOR_TOPIC,
    MOVEMENT_COMMANDS,
    MOVEMENT_TOPIC,
    STATUS_COLORS,
    TWIST_SCHEMA_ID,
)
from gapwatch.functions.frames import color_frame, twist_frame


def _choose(name: Column, frames: dict) -> Column:
    expr = None
    for value, frame in frames.items():
        lit = F.lit(bytearray(frame))
        expr = F.when(name == value, lit) if expr is None else expr.when(name == value, lit)
    return expr


def movement_value(command: Column, commands: dict | None = None, schema_id: int = TWIST_SCHEMA_ID) -> Column:
    """Framed Twist bytes of a command name."""
    commands = commands or MOVEMENT_COMMANDS
    return _choose(command, {k: twist_frame(v, schema_id) for k, v in commands.items()})


def color_value(color: Column, colors: dict | None = None, schema_id: int = COLOR_SCHEMA_ID) -> Column:
    """Framed Color bytes of a band name."""
    colors = colors or STATUS_COLORS
    return _choose(color, {k: color_frame(v, schema_id) for k, v in colors.items()})


def movement_records(
    decided: DataFrame,
    commands: dict | None = None,
    schema_id: int = TWIST_SCHEMA_ID,
    topic: str = MOVEMENT_TOPIC,
) -> DataFrame:
    """One keyed Twist record per emitted command."""
    return decided.where(F.col("command").isNotNull()).select(
        "scene",
        "seq",
        "key",
        F.lit(topic).alias("topic"),
        movement_value(F.col("command"), commands, schema_id).alias("value"),
    )


def color_records(
    decided: DataFrame,
    colors: dict | None = None,
    schema_id: int = COLOR_SCHEMA_ID,
    topic: str = COLOR_TOPIC,
) -> DataFrame:
    """One keyed Color record per emitted colour change."""
    return decided.where(F.col("color").isNotNull()).select(
        "scene",
        "seq",
        "key",
        F.lit(topic).alias("topic"),
        color_value(F.col("color"), colors, schema_id).alias("value"),
    )


def emission_records(
    emitted: DataFrame,
    commands: dict | None = None,
    colors: dict | None = None,
    twist_id: int = TWIST_SCHEMA_ID,
    color_id: int = COLOR_SCHEMA_ID,
    movement_topic: str = MOVEMENT_TOPIC,
    color_topic: str = COLOR_TOPIC,
) -> DataFrame:
    """Both record kinds from one emission table (kind, value), in one pass."""
    movement = F.col("kind") == "movement"
    return emitted.select(
        "*",
        F.when(movement, F.lit(movement_topic)).otherwise(F.lit(color_topic)).alias("topic"),
        F.when(movement, movement_value(F.col("value"), commands, twist_id))
        .otherwise(color_value(F.col("value"), colors, color_id))
        .alias("payload"),
    )


def in_scene_order(records: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Deal records out so that their sink receives them in seq order.

    Files: ranges of (topic, scene, seq), so that a scene's order runs on from
    one file to the next, however many tasks it takes.  Kafka: a robot's records
    of a scene by one task, as Kafka keeps order per key and producer.  Range
    bounds are sampled, so the records should come from a written table.
    """
    if fmt == "kafka":
        return records.repartition("scene", "key")
    return records.repartitionByRange("topic", "scene", "seq")


def write_records(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None, mode: str = "append"):
    """Write keyed records to Kafka or to a table partitioned by topic.

    Every task writes its records in seq order per scene; ``in_scene_order``
    deals them to the tasks.  Kafka gets key, value and topic columns.
    """
    if fmt == "kafka":
        (
            records.sortWithinPartitions("scene", "seq")
            .select(F.col("key").cast("binary").alias("key"), F.col("payload").alias("value"), "topic")
            .write.format("kafka")
            .options(**(options or {}))
            .save()
        )
        return
    (
        records.sortWithinPartitions("topic", "scene", "seq")
        .write.mode(mode)
        .format(fmt)
        .options(**(options or {}))
        .partitionBy("topic")
        .save(target)
    )
