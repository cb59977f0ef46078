"""Queries without SQL, checked against plain Python over the real tables:
JSON envelopes with ``json.loads``, frames with ``struct``, the broker and
JSON monitors with the sequential model, and the approximate reports
against exact answers within their stated error."""

import json
import math
import os
import struct
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq

from gapwatch.plans import monitor_jobs, pose_jobs
from gapwatch.functions.frames import color_frame, twist_frame
from tests.model import model_monitor

POSE_FIELDS = ["x", "y", "theta", "linear_velocity", "angular_velocity"]


def distinct_records(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return list({(r["topic"], r["partition"], r["offset"]): r for r in rows}.values())


def json_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        try:
            return float(v)
        except OverflowError:
            return math.copysign(math.inf, v)
    if isinstance(v, float):
        return v
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def classify(value):
    """Kind and fields of one envelope, by the envelope rules."""
    if value is None:
        return "rejected", None, None
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return "rejected", None, None
    if not isinstance(obj, dict):
        return "rejected", None, None
    meta, payload = obj.get("metadata"), obj.get("payload")
    if not isinstance(meta, dict) or not isinstance(payload, dict):
        return "rejected", None, None
    if any(meta.get(k) is None for k in ("mapping", "source", "type")):
        return "rejected", None, None
    pos = [json_number(payload.get(f)) for f in POSE_FIELDS]
    if all(p is not None for p in pos):
        return "position", meta, pos
    lin, ang = payload.get("linear"), payload.get("angular")
    if isinstance(lin, dict) and isinstance(ang, dict):
        vel = [json_number(part.get(a)) for part in (lin, ang) for a in "xyz"]
        if all(v is not None for v in vel):
            return "velocity", meta, vel
    return "rejected", None, None


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def varints(body):
    vals, cur, shift = [], 0, 0
    for byte in body:
        if shift > 28:
            return None
        cur |= (byte & 0x7F) << shift
        if cur >= 1 << 32:
            return None
        if byte & 0x80:
            shift += 7
        else:
            vals.append((cur >> 1) ^ -(cur & 1))
            cur, shift = 0, 0
    return vals if shift == 0 else None


def decode_command(rec):
    v, topic = rec["value"], rec["topic"]
    if v is None or len(v) < 5 or v[0] != 0:
        return "invalid", None
    sid = int.from_bytes(v[1:5], "big")
    if topic == "fleet.movement-commands" and sid == 42 and len(v) == 53:
        twist = struct.unpack("<6d", v[5:])
        names = {(0.0,) * 6: "stop", (1.0, 0.0, 0.0, 0.0, 0.0, 1.0): "circle"}
        return names.get(twist, "other_twist"), twist
    if topic == "fleet.background-color" and sid == 43:
        vals = varints(v[5:])
        if vals is not None and len(vals) == 3:
            names = {(255, 0, 0): "red", (250, 250, 0): "yellow", (0, 255, 0): "green"}
            return names.get(tuple(vals), "other_color"), tuple(vals)
    return "invalid", None


def expected_records(poses):
    """Framed records the monitor must emit for (scene, seq, key, x, y) rows."""
    out = set()
    for r in model_monitor(poses):
        if r["command"]:
            twist = (0.0,) * 6 if r["command"] == "stop" else (1.0, 0.0, 0.0, 0.0, 0.0, 1.0)
            out.add((r["scene"], r["seq"], r["key"], "fleet.movement-commands", twist_frame(twist, 42).hex().upper()))
        if r["color"]:
            rgb = {"red": (255, 0, 0), "yellow": (250, 250, 0), "green": (0, 255, 0)}[r["color"]]
            out.add((r["scene"], r["seq"], r["key"], "fleet.background-color", color_frame(rgb, 43).hex().upper()))
    return out


def test_broker_monitor_matches_model(spark, sf_mid):
    registry = pq.read_table(os.path.join(sf_mid, "schema_versions.parquet")).to_pylist()
    known = {r["schema_id"] for r in registry if r["subject"] == "fleet.positions-value"}
    poses = []
    for rec in distinct_records(sf_mid, "pose_records"):
        k, v = rec["key"], rec["value"]
        if k is None or v is None or len(v) != 25 or v[0] != 0 or int.from_bytes(v[1:5], "big") not in known:
            continue
        x, y = struct.unpack("<2f", v[5:13])
        poses.append((rec["partition"], rec["offset"], k.decode("utf-8"), x, y))
    got = {tuple(r) for r in monitor_jobs.broker_monitor(spark, sf_mid).collect()}
    assert got == expected_records(poses)


def test_json_monitor_matches_model(spark, sf_mid):
    poses = []
    for rec in distinct_records(sf_mid, "pose_messages"):
        kind, _, values = classify(rec["value"])
        if kind == "position":
            x, y = (float(np.float32(v)) for v in values[:2])
            poses.append((rec["partition"], rec["offset"], rec["key"].decode("utf-8") if rec["key"] else None, x, y))
    assert all(p[2] is not None for p in poses)
    want = {}
    for r in model_monitor(poses):
        if r["command"]:
            want[(r["scene"], r["seq"], "movement")] = r["command"]
        if r["color"]:
            want[(r["scene"], r["seq"], "color")] = r["color"]
    got = {(r.partition, r.offset, r.kind): r.value for r in monitor_jobs.json_monitor(spark, sf_mid).collect()}
    assert got == want


def test_quantiles_within_rank_error(spark, sf_mid):
    measured = pose_jobs.measured(spark, sf_mid).where("peer_key IS NOT NULL AND NOT isnan(distance)")
    per_scene = defaultdict(list)
    for r in measured.select("scene", "distance").collect():
        per_scene[r.scene].append(r.distance)
    got = {r.scene: r for r in pose_jobs.distance_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(per_scene)
    for scene, values in per_scene.items():
        values.sort()
        n = len(values)
        row = got[scene]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = max(1, math.ceil(q * n))
            positions = [i + 1 for i, d in enumerate(values) if d == v]
            assert positions, (scene, q, v)
            assert min(abs(p - rank) for p in positions) <= 0.01 * n + 1, (scene, q)


def test_active_robots_within_five_percent(spark, sf_mid):
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT (scene, key)) "
            f"FROM '{os.path.join(sf_mid, 'pose_log.parquet')}' GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.robots for r in pose_jobs.active_robots(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)
