"""Validation and decoding of broker records into typed rows.

Every check and decode is a Column expression, so ingest is one narrow,
codegen'd projection per record with no shuffle beyond the deduplication of
redeliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.config import (
    COLOR_SCHEMA_ID,
    COLOR_TOPIC,
    MOVEMENT_COMMANDS,
    MOVEMENT_TOPIC,
    POSE_SCHEMA_ID,
    POSE_SUBJECT,
    POSE_TOPIC,
    STATUS_COLORS,
    TWIST_SCHEMA_ID,
)
from gapwatch.functions.binary import be_unsigned, float32_from_bits, float32_hex, float64_from_bits, le_bits32, le_bits64, zigzag_varints
from gapwatch.functions.frames import frame_header
from gapwatch.schemas import POSE_FIELDS

POSE_FRAME_LENGTH = 25  # magic byte, 4-byte schema id, five float32


def schema_id(value) -> Column:
    """Bytes 2-5 of a framed value as a big-endian unsigned id."""
    v = F.col(value) if isinstance(value, str) else value
    return be_unsigned(v, 2, 4)


def registered_ids(registry: DataFrame, subject: str = POSE_SUBJECT) -> DataFrame:
    """Schema ids registered for a subject."""
    ids = registry.where(F.col("subject") == subject)
    return ids.select(F.col("schema_id").cast("long").alias("schema_id")).distinct()


def with_frame_check(records: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of a pose frame, or null.

    Order: null_key, null_value, bad_length, bad_magic, unknown_schema.
    """
    known_ids = known_ids.select(F.col("schema_id").alias("_sid"), F.lit(True).alias("_known"))
    records = records.join(known_ids, schema_id("value") == F.col("_sid"), "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("value").isNull(), "null_value")
        .when(F.length("value") != POSE_FRAME_LENGTH, "bad_length")
        .when(F.substring("value", 1, 1) != F.lit(bytearray(b"\x00")), "bad_magic")
        .when(~known, "unknown_schema")
    )
    return records.withColumn("reason", reason).drop("_sid", "_known")


def with_pose_fields(checked: DataFrame) -> DataFrame:
    """Add the pose's floats, null for rejected records.

    One projection per step: body, bit patterns, then numbers.  Each value is
    then worked out once, although the next step reads it several times.
    """
    body = F.when(F.col("reason").isNull(), F.hex(F.substring("value", 6, 4 * len(POSE_FIELDS))))
    df = checked.withColumn("_body", body)
    df = df.withColumns({f"_bits_{f}": le_bits32("_body", 4 * i) for i, f in enumerate(POSE_FIELDS)})
    df = df.withColumns({f: float32_from_bits(F.col(f"_bits_{f}")) for f in POSE_FIELDS})
    return df.drop("_body", *[f"_bits_{f}" for f in POSE_FIELDS])


def decode_poses(checked: DataFrame) -> DataFrame:
    """Accepted records as canonical poses: scene = partition, seq = offset."""
    return with_pose_fields(checked.where(F.col("reason").isNull())).select(
        F.col("partition").cast("long").alias("scene"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        *POSE_FIELDS,
    )


def landed_records(checked: DataFrame) -> DataFrame:
    """Checked records as stored: typed poses and rejects, told apart by
    ``output``.  Rejects keep their place in the log and the reason only."""
    fine = F.col("reason").isNull()
    return with_pose_fields(checked).select(
        F.when(fine, "poses").otherwise("rejects").alias("output"),
        F.col("partition").cast("long").alias("scene"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        F.when(fine, F.col("key").cast("string")).alias("key"),
        *POSE_FIELDS,
        "reason",
    )


def landed_rejects(landed: DataFrame) -> DataFrame:
    """Rejects of a landed table with their reason."""
    return landed.where(F.col("output") == "rejects").select(
        F.col("scene").cast("int").alias("partition"), F.col("seq").alias("offset"), "reason"
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected records with their reason."""
    return checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


# --- JSON envelopes -----------------------------------------------------------------

_VEC = "struct<x:string,y:string,z:string>"
# The value is parsed as the first of two array elements.  The second holds the
# value's own hash, so it is only found in its place if the value is exactly one
# JSON value: text that closes the array early cannot contain its own hash.
ENVELOPE_DDL = (
    "array<struct<payload:struct<x:string,y:string,theta:string,linear_velocity:string,angular_velocity:string,"
    f"linear:{_VEC},angular:{_VEC}>,metadata:struct<mapping:string,source:string,type:string>,closing:string>>"
)
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Fields are read as text so that numbers, numeric strings and the bare NaN
# token all arrive; Jackson writes non-finite tokens back quoted.
_NON_FINITE = {'"NaN"': "NaN", '"Infinity"': "Infinity", '"-Infinity"': "-Infinity"}
# Decimal notation only: a cast alone also takes "1.5d" and hexadecimal floats.
_NUMERIC = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def json_number(text: Column) -> Column:
    """A JSON number or numeric string as double; null for anything else."""
    t = text
    for quoted, plain in _NON_FINITE.items():
        t = F.when(text == quoted, F.lit(plain)).otherwise(t)
    return F.when(t.rlike(_NUMERIC), t.try_cast("double"))


def single_object(value: Column) -> Column:
    """The envelope in a text that is exactly one JSON object, else null."""
    closing = F.sha2(value, 256)
    listed = F.concat(F.lit("["), value, F.lit(',{"closing":"'), closing, F.lit('"}]'))
    parsed = F.from_json(listed, ENVELOPE_DDL, JSON_OPTIONS)
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["closing"] == closing), F.get(parsed, F.lit(0)))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Classify JSON pose envelopes as 'position', 'velocity' or 'rejected'.

    Valid envelopes are objects with metadata (mapping, source, type) and a
    payload object.  Position needs the five pose fields as numbers (or
    numeric strings) and wins over velocity, which needs linear and angular
    x, y, z.  Extra fields are ignored.
    """
    j = single_object(F.col("value").cast("string"))
    df = records.select(
        "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), j.alias("_j")
    )
    meta_ok = (
        F.col("_j.metadata.mapping").isNotNull()
        & F.col("_j.metadata.source").isNotNull()
        & F.col("_j.metadata.type").isNotNull()
        & F.col("_j.payload").isNotNull()
    )
    numbers = {f: F.col(f"_j.payload.{f}") for f in POSE_FIELDS}
    numbers |= {f"{part}_{axis}": F.col(f"_j.payload.{part}.{axis}") for part in ("linear", "angular") for axis in "xyz"}
    # Converted in a projection of their own, as the kind and the output both read them.
    df = df.withColumns({f"_{name}": json_number(text) for name, text in numbers.items()})
    pos = {f: F.col(f"_{f}") for f in POSE_FIELDS}
    vel = {f: F.col(f"_{f}") for f in numbers if f not in pos}
    is_pos = meta_ok
    for c in pos.values():
        is_pos = is_pos & c.isNotNull()
    is_vel = meta_ok
    for c in vel.values():
        is_vel = is_vel & c.isNotNull()
    kind = F.when(is_pos, "position").when(is_vel, "velocity").otherwise("rejected")
    df = df.withColumn("kind", kind)
    valid = F.col("kind") != "rejected"
    return df.select(
        "partition",
        "offset",
        "key",
        "kind",
        *[F.when(valid, F.col(f"_j.metadata.{m}")).alias(m) for m in ("mapping", "source", "type")],
        *[F.when(F.col("kind") == "position", c).alias(f) for f, c in pos.items()],
        *[F.when(F.col("kind") == "velocity", c).alias(f) for f, c in vel.items()],
        "timestamp",
    )


def envelope_poses(envelopes: DataFrame) -> DataFrame:
    """Position envelopes as canonical poses (float32 coordinates)."""
    return envelopes.where(F.col("kind") == "position").select(
        F.col("partition").cast("long").alias("scene"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        "key",
        *[F.col(f).cast("float").alias(f) for f in POSE_FIELDS],
    )


def framed_poses(envelopes: DataFrame, schema_id: int = POSE_SCHEMA_ID, topic: str = POSE_TOPIC) -> DataFrame:
    """Envelopes as keyed, Avro-framed pose records: (partition, offset,
    timestamp, topic, key, payload), placed as their source.

    ``payload`` is null for what is no pose record: envelopes that are not
    positions, or name no robot.
    """
    numbers = [float32_hex(f) for f in POSE_FIELDS]
    frame = F.unhex(F.concat(F.lit(frame_header(schema_id).hex()), *numbers))
    named = (F.col("kind") == "position") & F.col("key").isNotNull()
    return envelopes.select(
        "partition", "offset", "timestamp", F.lit(topic).alias("topic"), "key", F.when(named, frame).alias("payload")
    )


# --- command records ----------------------------------------------------------------


def decode_commands(
    records: DataFrame,
    commands: dict | None = None,
    colors: dict | None = None,
    twist_id: int = TWIST_SCHEMA_ID,
    color_id: int = COLOR_SCHEMA_ID,
    movement_topic: str = MOVEMENT_TOPIC,
    color_topic: str = COLOR_TOPIC,
) -> DataFrame:
    """Decode framed Twist and Color records into named commands.

    kind is a known command or colour name, other_twist / other_color for
    other decodable values, or invalid.
    """
    commands = commands or MOVEMENT_COMMANDS
    colors = colors or STATUS_COLORS
    v = F.col("value")
    framed = v.isNotNull() & (F.length(v) >= 5) & (F.substring(v, 1, 1) == F.lit(bytearray(b"\x00")))
    sid = schema_id(v)
    twist_ok = framed & (F.col("topic") == movement_topic) & (sid == twist_id) & (F.length(v) == 5 + 48)
    color_frame = framed & (F.col("topic") == color_topic) & (sid == color_id)
    twist_names = ["linear_x", "linear_y", "linear_z", "angular_x", "angular_y", "angular_z"]
    # One projection per step, so that each reads finished columns and the
    # generated code stays small: body, bit patterns, then numbers.
    df = records.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        "timestamp",
        F.when(twist_ok, F.hex(F.substring(v, 6, 48))).alias("_body"),
        F.when(color_frame, zigzag_varints(F.expr("substring(value, 6)"), 3)).alias("_ints"),
    )
    df = df.select(
        "*",
        F.col("_body").isNotNull().alias("_twist"),
        F.col("_ints").isNotNull().alias("_color"),
        *[le_bits64("_body", 8 * i).alias(f"_bits_{n}") for i, n in enumerate(twist_names)],
    )
    df = df.select(
        "*",
        *[float64_from_bits(F.col(f"_bits_{n}")).alias(f"_{n}") for n in twist_names],
        *[F.when(F.col("_color"), F.col("_ints")[i].cast("int")).alias(f"_{c}") for i, c in enumerate("rgb")],
    )
    twist = {n: F.col(f"_{n}") for n in twist_names}
    rgb = {c: F.col(f"_{c}") for c in "rgb"}

    kind = None
    for name, values in commands.items():
        cond = F.col("_twist")
        for n, val in zip(twist_names, values):
            cond = cond & (twist[n] == F.lit(float(val)))
        kind = F.when(cond, name) if kind is None else kind.when(cond, name)
    for name, values in colors.items():
        cond = F.col("_color")
        for c, val in zip("rgb", values):
            cond = cond & (rgb[c] == F.lit(int(val)))
        kind = kind.when(cond, name)
    kind = kind.when(F.col("_twist"), "other_twist").when(F.col("_color"), "other_color").otherwise("invalid")
    return df.select(
        "topic",
        "partition",
        "offset",
        "key",
        kind.alias("kind"),
        *[rgb[c].alias(c) for c in "rgb"],
        *[twist[n].alias(n) for n in twist_names],
        "timestamp",
    )
