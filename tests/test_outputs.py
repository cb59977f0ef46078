"""How jobs write: record order in the sinks, a stream that runs on, the
snapshot merge and the emission clock."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gapwatch.config import MonitorParams
from gapwatch.operators.latest import latest_pose
from gapwatch.plans import monitor_jobs, pose_jobs, stream_jobs
from gapwatch.schemas import POSE_COLUMNS, POSE_SCHEMA
from gapwatch.sources.snapshot import manifest, merge_snapshot, read_snapshot
from tests.frames import assert_same, spark_rows


def test_scenes_keep_seq_order_across_files(spark, sf_small, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        monitor_jobs.run_monitor(spark, pose_jobs.poses(spark, sf_small), scratch, MonitorParams(block_span=16))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.parquet(scratch).select(
        "topic", "scene", "seq", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("place")
    )
    rows = sorted(written.collect(), key=lambda r: (r.topic, r.file, r.place))
    assert len({r.file for r in rows}) > 2
    places = [(r.topic, r.scene, r.seq) for r in rows]
    assert places == sorted(places)


def test_schema_ids_reach_the_frames(spark, sf_small, scratch):
    params = MonitorParams(twist_schema_id=7, color_schema_id=8)
    monitor_jobs.run_monitor(spark, pose_jobs.poses(spark, sf_small), scratch, params)
    heads = monitor_jobs.read_emitted(spark, scratch).select("kind", F.hex(F.substring("payload", 1, 5)).alias("head"))
    assert {tuple(r) for r in heads.distinct().collect()} == {("movement", "0000000007"), ("color", "0000000008")}


def test_monitor_stream_runs_on_until_stopped(spark, sf_small, scratch):
    out = os.path.join(scratch, "out")
    poses = stream_jobs.read_stream(spark, sf_small, POSE_SCHEMA, "pose_log")
    query = stream_jobs.start_monitor_stream(
        poses, out, os.path.join(scratch, "checkpoint"), trigger={"processingTime": "1 second"}
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = monitor_jobs.read_emitted(spark, out).select(*stream_jobs.EMISSION_COLUMNS)
    assert_same(got, spark_rows(pose_jobs.monitor_emissions(spark, sf_small)), "running monitor vs batch")


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, sf_small, scratch):
    poses = pose_jobs.poses(spark, sf_small)
    merge_snapshot(spark, scratch, poses, 0, buckets=16)
    before = manifest(spark, scratch, 0)
    robot = poses.where("key is not null and scene is not null").orderBy("scene", "key").limit(1)
    moved = robot.selectExpr("scene", "9000000000 as seq", "ts", "key", *POSE_COLUMNS[4:])
    (bucket,) = merge_snapshot(spark, scratch, moved, 1)
    assert manifest(spark, scratch, 1) == before | {bucket: 1}
    want = latest_pose(poses.unionByName(moved))
    assert_same(read_snapshot(spark, scratch, 1), spark_rows(want), "one robot moved")
    # The version before stays readable, and a batch without poses touches nothing.
    assert_same(read_snapshot(spark, scratch, 0), spark_rows(latest_pose(poses)), "version before")
    assert merge_snapshot(spark, scratch, poses.limit(0), 2) == []
    assert_same(read_snapshot(spark, scratch, 2), spark_rows(want), "nothing merged")


def test_one_emission_clock_for_a_run(spark, sf_small):
    now = dt.datetime(2026, 5, 9, 12, 30)
    stamped = pose_jobs.stamped_distances(spark, sf_small, now)
    clock = stamped.select(F.date_format("emitted_at", "yyyy-MM-dd HH:mm:ss").alias("t")).distinct().collect()
    assert [r.t for r in clock] == ["2026-05-09 12:30:00"]
    want = pose_jobs.measured(spark, sf_small).select("scene", "seq", "key", "distance", "ts")
    assert_same(stamped.drop("emitted_at"), spark_rows(want), "stamped distances")
