"""Explicit schemas of every table the engine reads or writes (no inference)."""

from __future__ import annotations

from pyspark.sql import types as T

POSE_FIELDS = ["x", "y", "theta", "linear_velocity", "angular_velocity"]

# Canonical pose relation: one row per pose, ordered by seq within a scene.
POSE_SCHEMA = T.StructType(
    [
        T.StructField("scene", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
    ]
    + [T.StructField(f, T.FloatType()) for f in POSE_FIELDS]
)

POSE_COLUMNS = [f.name for f in POSE_SCHEMA.fields]

# Records as a broker delivers them (the columns of Spark's Kafka source).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

SCHEMA_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# Ingested pose records: typed poses and rejects in one partitioned table.
LANDED_SCHEMA = T.StructType(
    POSE_SCHEMA.fields + [T.StructField("reason", T.StringType()), T.StructField("output", T.StringType())]
)

# What a running monitor remembers of a scene: one row for each of its two
# smallest robot keys.
SCENE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("scene", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("x", T.FloatType()),
        T.StructField("y", T.FloatType()),
        T.StructField("stopped", T.BooleanType()),
        T.StructField("band", T.StringType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Emissions of the monitor: one row per command or colour change.
EMISSION_SCHEMA = T.StructType(
    [
        T.StructField("scene", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("distance", T.FloatType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Emissions as written to the broker's topics.
EMITTED_RECORD_SCHEMA = T.StructType(
    EMISSION_SCHEMA.fields + [T.StructField("payload", T.BinaryType()), T.StructField("topic", T.StringType())]
)

# Pose records made from JSON envelopes; those without a payload were set aside.
BRIDGED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("bridged", T.BooleanType()),
    ]
)

# Landed pose frames of producers of many releases.
FRAME_SCHEMA = T.StructType(POSE_SCHEMA.fields[:4] + [T.StructField("value", T.BinaryType())])
