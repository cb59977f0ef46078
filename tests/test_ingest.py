"""Wire formats: frame encoding, pose and command decoding, reject order and
JSON envelope rules, on rows built here (all made up for the tests) and on
the small data set."""

import json
import math
import os
import struct

import pytest
from pyspark.sql import functions as F

from gapwatch.functions.binary import float64_from_bits, le_bits64, le_float32, zigzag_varints
from gapwatch.functions.frames import color_body, color_frame, twist_body, twist_frame, zigzag_varint
from gapwatch.operators.ingest import decode_commands, decode_poses, parse_envelopes, with_frame_check
from gapwatch.schemas import RECORD_SCHEMA

# Avro bodies of the fixed payloads, as an Avro encoder writes them.
POSE_BODY = "0000204100003841000000000000803f0000803f"  # (10, 11.5, 0, 1, 1)
RED_BODY = "fe030000"
YELLOW_BODY = "f403f40300"
GREEN_BODY = "00fe0300"
CIRCLE_BODY = "000000000000f03f" + "00" * 32 + "000000000000f03f"
STOP_BODY = "00" * 48


def test_payload_bodies():
    assert struct.pack("<5f", 10, 11.5, 0, 1, 1).hex() == POSE_BODY
    assert color_body((255, 0, 0)).hex() == RED_BODY
    assert color_body((250, 250, 0)).hex() == YELLOW_BODY
    assert color_body((0, 255, 0)).hex() == GREEN_BODY
    assert twist_body((1, 0, 0, 0, 0, 1)).hex() == CIRCLE_BODY
    assert twist_body((0,) * 6).hex() == STOP_BODY
    assert twist_frame((0,) * 6, 42).hex().upper() == "000000002A" + "0" * 96
    assert color_frame((255, 0, 0), 43).hex().upper() == "000000002BFE030000"
    assert zigzag_varint(-1) == b"\x01"
    assert zigzag_varint(-(2**31)) == b"\xff\xff\xff\xff\x0f"


def record(key, value, topic="fleet.positions", partition=0, offset=0):
    import datetime as dt

    return (
        None if key is None else key.encode(),
        value,
        topic,
        partition,
        offset,
        dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc),
        None,
    )


def frame(schema_id, body: bytes, magic=b"\x00"):
    return magic + struct.pack(">I", schema_id) + body


def test_float_decoding_edge_cases(spark):
    values = [0.0, -0.0, 1.1, -3.5, 1e-45, 1.17549435e-38, 3.4028235e38, float("inf"), float("-inf"), float("nan")]
    rows = [(struct.pack("<f", v) + struct.pack("<d", v),) for v in values]
    df = spark.createDataFrame(rows, "b binary")
    got = df.select(le_float32("b", 1).alias("f"), float64_from_bits(le_bits64(F.hex("b"), 4)).alias("d")).collect()
    for v, r in zip(values, got):
        f32 = struct.unpack("<f", struct.pack("<f", v))[0]
        if math.isnan(v):
            assert math.isnan(r.f) and math.isnan(r.d)
        else:
            assert r.f == f32 and math.copysign(1, r.f) == math.copysign(1, f32)
            assert r.d == v and math.copysign(1, r.d) == math.copysign(1, v)


def test_varint_parsing(spark):
    cases = [
        (b"\xfe\x03\x00\x00", 3, [255, 0, 0]),
        (b"\xf4\x03\xf4\x03\x00", 3, [250, 250, 0]),
        (b"\x01\x02\x03", 3, [-1, 1, -2]),
        (b"\xff\xff\xff\xff\x0f", 1, [-(2**31)]),
        (b"\x80\x00\xfe\xff\xff\xff\x0f", 2, [0, 2**31 - 1]),
        (b"\x01\x02\x03", 2, None),  # one too many
        (b"\xfe\x03\x00\x80", 3, None),  # last varint unfinished
        (b"\xff\xff\xff\xff\x1f", 1, None),  # more than 32 bits
        (b"\x80\x80\x80\x80\x80\x01", 1, None),  # six bytes
        (b"\x00" * 100_000, 3, None),
        (b"", 3, None),
    ]
    for value, count, expected in cases:
        df = spark.createDataFrame([(value,)], "b binary")
        assert df.select(zigzag_varints("b", count).alias("v")).first().v == expected


def test_frame_checks_in_order(spark):
    good = frame(41, struct.pack("<5f", 1, 2, 3, 4, 5))
    rows = [
        record(None, None, offset=1),  # both null: key is checked first
        record("a", None, offset=2),
        record("a", good[:24], offset=3),
        record("a", frame(41, struct.pack("<5f", 1, 2, 3, 4, 5), magic=b"\x01"), offset=4),
        record("a", frame(9999, struct.pack("<5f", 1, 2, 3, 4, 5)), offset=5),
        record("a", frame(43, struct.pack("<5f", 1, 2, 3, 4, 5)), offset=6),
        record("robot-3 ", good, offset=7),
        record("b", frame(57, struct.pack("<5f", float("nan"), 2, 3, 4, 5)), offset=8),
    ]
    checked = with_frame_check(
        spark.createDataFrame(rows, RECORD_SCHEMA), spark.createDataFrame([(41,), (57,)], "schema_id long")
    )
    reasons = {r.offset: r.reason for r in checked.collect()}
    assert reasons == {
        1: "null_key", 2: "null_value", 3: "bad_length", 4: "bad_magic",
        5: "unknown_schema", 6: "unknown_schema", 7: None, 8: None,
    }
    poses = {r.seq: r for r in decode_poses(checked).collect()}
    assert poses[7].key == "robot-3 " and (poses[7].x, poses[7].y, poses[7].angular_velocity) == (1.0, 2.0, 5.0)
    assert math.isnan(poses[8].x)


def test_command_decoding(spark):
    mv, col = "fleet.movement-commands", "fleet.background-color"
    rows = [
        record("a", frame(42, twist_body((0,) * 6)), mv, offset=1),
        record("a", frame(42, twist_body((1, 0, 0, 0, 0, 1))), mv, offset=2),
        record("a", frame(42, twist_body((0.5, 0, 0, 0, 0, -1))), mv, offset=3),
        record("a", frame(42, twist_body((0,) * 6))[:40], mv, offset=4),
        record("a", frame(43, color_body((255, 0, 0))), col, offset=5),
        record("a", frame(43, color_body((250, 250, 0))), col, offset=6),
        record("a", frame(43, color_body((0, 255, 0))), col, offset=7),
        record("a", frame(43, color_body((300, -4, 0))), col, offset=8),
        record("a", frame(43, color_body((1, 2))), col, offset=9),
        record("a", frame(43, color_body((1, 2, 3)), magic=b"\x01"), col, offset=10),
        record("a", None, col, offset=11),
        record("a", frame(42, color_body((255, 0, 0))), col, offset=12),
    ]
    got = {r.offset: r for r in decode_commands(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    kinds = {o: r.kind for o, r in got.items()}
    assert kinds == {
        1: "stop", 2: "circle", 3: "other_twist", 4: "invalid", 5: "red", 6: "yellow", 7: "green",
        8: "other_color", 9: "invalid", 10: "invalid", 11: "invalid", 12: "invalid",
    }
    assert (got[8].r, got[8].g, got[8].b) == (300, -4, 0)
    assert got[3].linear_x == 0.5 and got[3].angular_z == -1.0 and got[3].r is None
    assert got[5].linear_x is None


ENVELOPE_META = {"mapping": "robot-2", "source": "positions", "type": "turtlesim/msg/Pose"}
POSITION = json.dumps(
    {
        "payload": {"x": 1, "y": 2.0, "theta": 0, "linear_velocity": 1, "angular_velocity": 1},
        "metadata": ENVELOPE_META,
    }
)


@pytest.mark.parametrize(
    "value,kind",
    [
        (json.dumps({"payload": {"x": 10.0, "y": 11.5, "theta": 0.0, "linear_velocity": 1.0, "angular_velocity": 1.0}, "metadata": ENVELOPE_META}), "position"),
        (json.dumps({"payload": {"linear": {"x": 1, "y": 0, "z": 0}, "angular": {"x": 0, "y": 0, "z": 1}}, "metadata": ENVELOPE_META}), "velocity"),
        (json.dumps({"payload": {"x": 1, "y": 2, "theta": 0, "linear_velocity": 1, "angular_velocity": 1, "linear": {"x": 1, "y": 0, "z": 0}, "angular": {"x": 0, "y": 0, "z": 1}}, "metadata": ENVELOPE_META}), "position"),
        (json.dumps({"payload": {"x": "1.5", "y": 2, "theta": 0, "linear_velocity": 1, "angular_velocity": 1, "extra": "x" * 300}, "metadata": ENVELOPE_META}), "position"),
        ('{"payload": {"x": NaN, "y": 2, "theta": 0, "linear_velocity": 1, "angular_velocity": 1}, "metadata": {"mapping": "a", "source": "s", "type": "t"}}', "position"),
        (json.dumps({"payload": {"r": 1, "g": 2, "b": 3}, "metadata": ENVELOPE_META}), "rejected"),
        (json.dumps({"payload": {"x": 1, "y": 2, "theta": 0, "linear_velocity": 1}, "metadata": ENVELOPE_META}), "rejected"),
        (json.dumps({"payload": {"x": 1, "y": 2, "theta": 0, "linear_velocity": 1, "angular_velocity": 1}}), "rejected"),
        (json.dumps({"payload": {"x": "abc", "y": 2, "theta": 0, "linear_velocity": 1, "angular_velocity": 1}, "metadata": ENVELOPE_META}), "rejected"),
        ('{"payload": {"x": 1, "y": 2', "rejected"),
        (POSITION, "position"),
        (f"  {POSITION}\n", "position"),
        (POSITION + " more", "rejected"),
        (POSITION + POSITION, "rejected"),
        (f"{POSITION},{POSITION}", "rejected"),
        (POSITION + "] more", "rejected"),
        (POSITION + ',{"closing":"0"}] more', "rejected"),
        (f"[{POSITION}]", "rejected"),
        (POSITION.replace('"', "'"), "rejected"),
        (POSITION.replace('"x": 1', '"x": "1.5d"'), "rejected"),
        (POSITION.replace('"x": 1', '"x": "0x1p3"'), "rejected"),
        (POSITION.replace('"x": 1', '"x": "-1.5e3"'), "position"),
        (None, "rejected"),
    ],
)
def test_envelope_kinds(spark, value, kind):
    rows = [record("robot-2", None if value is None else value.encode(), "fleet.positions-json")]
    got = parse_envelopes(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()[0]
    assert got.kind == kind
    if kind == "rejected":
        assert got.mapping is None and got.x is None
    if kind == "position":
        assert got.linear_x is None and got.y in (2.0, 11.5) and got.mapping is not None


def test_export_round_trip(spark, sf_small):
    from gapwatch.plans.monitor_jobs import export_envelopes

    exported = export_envelopes(spark, sf_small, message_type="arena/msg/Pose")
    envelopes = parse_envelopes(
        exported.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit("fleet.positions-json").alias("topic"),
            F.col("scene").cast("int").alias("partition"),
            F.col("seq").alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
    )
    assert envelopes.where(F.col("kind") != "position").count() == 0
    poses = spark.read.parquet(os.path.join(sf_small, "pose_log.parquet")).dropDuplicates(["scene", "seq"])
    joined = envelopes.join(
        poses.select(F.col("scene").cast("int").alias("partition"), F.col("seq").alias("offset"), F.col("x").alias("px"), F.col("key").alias("pkey")),
        ["partition", "offset"],
    )
    assert joined.count() == poses.count()
    bad = joined.where(
        ~((F.col("x").cast("float") == F.col("px")) | (F.isnan("x") & F.isnan("px")))
        | (F.col("mapping") != F.col("pkey"))
        | (F.col("type") != "arena/msg/Pose")
        | (F.col("theta") != 0)
        | (F.col("linear_velocity") != 1)
    )
    assert bad.count() == 0
