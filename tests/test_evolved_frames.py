"""Frames of many schema versions against a plain encoder, one value at a time.

Schemas and values are invented for these tests.
"""

import datetime as dt
import json
import os
import random
import struct

import numpy as np

from gapwatch.operators.evolved_frames import decode_frames
from gapwatch.schemas import FRAME_SCHEMA, POSE_FIELDS

NOW = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
LINK = {"type": "enum", "name": "Link", "symbols": ["A", "B"]}
HOST = {"type": "record", "name": "Host", "fields": [{"name": "x", "type": "float"}, {"name": "link", "type": LINK}]}
OTHERS = [
    "null", "boolean", "int", "long", "float", "double", "string", "bytes", {"type": "string", "logicalType": "uuid"},
    ["null", "double"], ["string", "null", HOST], {"type": "fixed", "name": "Four", "size": 4}, LINK, HOST,
    {"type": "array", "items": "string"}, {"type": "map", "values": ["null", "long"]}, {"type": "array", "items": HOST},
]


def varint(n):
    n, out = n << 1 ^ n >> 63, b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def written(r, kind):
    """A random value of a type, as Avro writes it."""
    if isinstance(kind, list):
        branch = r.randrange(len(kind))
        return varint(branch) + written(r, kind[branch])
    name = kind["type"] if isinstance(kind, dict) else kind
    if name in ("string", "bytes"):
        return varint(n := r.choice([0, 1, 70])) + r.randbytes(n)
    if name == "record":
        return b"".join(written(r, f["type"]) for f in kind["fields"])
    if name in ("array", "map"):
        out = b""
        for _ in range(r.randrange(3)):
            items = [(b"" if name == "array" else varint(1) + b"k") + written(r, kind["items" if name == "array" else "values"]) for _ in range(r.randrange(1, 4))]
            data = b"".join(items)
            out += varint(-len(items)) + varint(len(data)) + data if r.random() < 0.5 else varint(len(items)) + data
        return out + b"\x00"
    sizes = {"null": 0, "boolean": 1, "float": 4, "double": 8, "fixed": 4}
    return r.randbytes(sizes[name]) if name in sizes else varint(r.randrange(2) if name == "enum" else r.randrange(-(1 << 31), 1 << 31))


def test_frames_of_random_versions(spark):
    r = random.Random(12)
    registry, rows, expected = [], [], {}
    for version in range(12):
        fields = [{"name": f, "type": r.choice(["float", "float", "int", "long", {"type": "float"}])} for f in POSE_FIELDS]
        fields += [{"name": f"more{i}", "type": r.choice(OTHERS), "default": None} for i in range(r.randrange(5))]
        r.shuffle(fields)
        registry.append((version, "poses", json.dumps({"type": "record", "name": "Pose", "fields": fields})))
        for _ in range(25):
            body, pose = b"", {}
            for field in fields:
                if field["name"] in POSE_FIELDS:
                    whole = field["type"] in ("int", "long")
                    value = r.randrange(-(1 << 31), 1 << 31) if whole else r.choice([0.5, -3.25, float("nan"), 1e-40])
                    body += varint(value) if whole else struct.pack("<f", value)
                    pose[field["name"]] = float(np.float32(value))
                else:
                    body += written(r, field["type"])
            frame = b"\x00" + struct.pack(">I", version) + body
            rows.append((1, len(rows), NOW, "a", frame))
            expected[len(rows) - 1] = (None, *(pose[f] for f in POSE_FIELDS))
            for broken in (frame + b"\x00", frame[:-1] if len(body) else frame):
                rows.append((1, len(rows), NOW, "a", broken))
                expected[len(rows) - 1] = ("bad_body", *[None] * 5)
    found = decode_frames(spark.createDataFrame(rows, FRAME_SCHEMA), spark.createDataFrame(registry, "schema_id int, subject string, schema string"), "poses")
    got = {f.seq: tuple(f)[4:] for f in found.collect()}
    assert {k: str(v) for k, v in got.items()} == {k: str(v) for k, v in expected.items()}


def test_reasons(spark):
    fields = [{"name": f, "type": "float"} for f in POSE_FIELDS]
    doubled = [{"name": "x", "type": "double"}, *fields[1:]]
    schemas = [(1, "poses", fields), (2, "poses", fields[1:]), (3, "poses", doubled), (4, "other", fields)]
    registry = spark.createDataFrame([(i, s, json.dumps({"type": "record", "name": "P", "fields": f})) for i, s, f in schemas], "schema_id int, subject string, schema string")
    body = struct.pack("<5f", 1, 2, 3, 4, 5)
    cases = [
        (None, None, "null_key"), ("a", None, "null_value"), ("a", b"\x01\x00", "bad_length"), ("a", b"\x01\x00\x00\x00\x09" + body, "bad_magic"),
        *[("a", b"\x00\x00\x00\x00" + bytes([i]) + body, why) for i, why in enumerate(["unknown_schema", None, *["incompatible_schema"] * 2, "unknown_schema"])],
        ("a", b"\x00\x00\x00\x00\x01", "bad_body"),
    ]
    frames = spark.createDataFrame([(1, i, NOW, key, value) for i, (key, value, _) in enumerate(cases)], FRAME_SCHEMA)
    assert [r.reason for r in decode_frames(frames, registry, "poses").orderBy("seq").collect()] == [c[2] for c in cases]
    assert decode_frames(frames, registry.where("false"), "poses").where("reason is null").count() == 0
