"""Streams equal their batch forms when the input is split into
micro-batches, restarted from the checkpoint in between, and redelivered."""

import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gapwatch.config import MonitorParams
from gapwatch.operators.peers import measure
from gapwatch.operators.transitions import decide
from gapwatch.plans import monitor_jobs, pose_jobs, stream_jobs
from gapwatch.schemas import POSE_SCHEMA, RECORD_SCHEMA
from gapwatch.streaming import scene_state
from tests.frames import assert_same, spark_rows


def split_in_order(src, out_dir, chunks, order_cols, group_cols, redeliver=40):
    """Write a table as ``chunks`` files that keep each group in order, plus
    copies of some earlier rows in the last file (late redeliveries).

    Rows are taken from the Arrow table by index, so values (NaN included)
    are written exactly as stored."""
    table = pq.read_table(src)
    df = table.select([*group_cols, order_cols]).to_pandas()
    rank = df.groupby(group_cols)[order_cols].rank(method="dense")
    size = rank.groupby([df[c] for c in group_cols]).transform("max")
    chunk = ((rank - 1) * chunks // size.clip(lower=1)).clip(upper=chunks - 1).astype(int).to_numpy()
    files = []
    assert len(set(chunk)) == chunks  # every file brings new rows
    for c in range(chunks):
        picked = list(np.flatnonzero(chunk == c))
        if c == chunks - 1:
            picked += list(np.flatnonzero(chunk == 0)[:redeliver])
        path = os.path.join(out_dir, f"part-{c:03d}.parquet")
        pq.write_table(table.take(pa.array(picked, type=pa.int64())), path)
        files.append(path)
    return files


def staged(files, stage_dir, upto):
    """Make the first ``upto`` files visible in the stream's input folder."""
    os.makedirs(stage_dir, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(stage_dir, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)
    return stage_dir


def test_monitor_stream_equals_batch_across_restart(spark, sf_mid, scratch):
    src = os.path.join(sf_mid, "pose_log.parquet")
    os.makedirs(os.path.join(scratch, "all"))
    files = split_in_order(src, os.path.join(scratch, "all"), 4, "seq", ["scene"])
    stage = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        poses = stream_jobs.read_stream(spark, stage, POSE_SCHEMA, max_files_per_trigger=1)
        return stream_jobs.start_monitor_stream(poses, out, ckpt)

    staged(files, stage, 2)
    run()
    staged(files, stage, 4)
    run()
    streamed = spark.read.parquet(out).select("scene", "seq", "key", "distance", "kind", "value")
    expected = spark_rows(pose_jobs.monitor_emissions(spark, sf_mid))
    assert_same(streamed, expected, "monitor stream vs batch")

    # The metrics of all micro-batches add up to the batch totals.
    batch = monitor_jobs.stream_taps(spark, sf_mid)
    metrics = spark.read.parquet(f"{out}-metrics")
    assert metrics.select("batch_id").distinct().count() == metrics.count() == 4
    assert metrics.agg(*[F.sum(c).alias(c) for c in batch.columns]).collect() == batch.collect()


def test_giant_scene_takes_several_tasks(spark, scratch):
    """One scene in blocks of 50 poses, in micro-batches, against the batch monitor."""
    r = random.Random(8)
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    where = [1.0, 2.5, 4.0, 5.5, 7.0, float("nan")]
    poses = [(7, 3 * i, now, r.choice("edcba"[: 1 + i // 150]), r.choice(where), r.choice(where), 0.0, 1.0, 1.0) for i in range(900)]
    params = MonitorParams(block_span=50)
    tasks = []

    def write(decided, batch_id):
        decided.write.mode("overwrite").parquet(f"{scratch}/out/batch_id={batch_id}")
        tasks.append(decided.groupBy(F.spark_partition_id()).count().count())

    for i in range(0, 900, 300):
        # Poses of the file before come again.
        part = poses[max(0, i - 100) : i + 300]
        spark.createDataFrame(part, POSE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = stream_jobs.read_stream(spark, f"{scratch}/in/*", POSE_SCHEMA)
        stream_jobs.run_monitor_stream(stream, write, f"{scratch}/checkpoint", params)
    want = decide(measure(spark.createDataFrame(poses, POSE_SCHEMA), 50))
    columns = ["scene", "seq", "key", "peer_key", "peer_seq", "distance", "command", "color", "stopped", "band"]
    assert_same(spark.read.parquet(f"{scratch}/out").select(*columns), spark_rows(want.select(*columns)), "one scene")
    assert len(tasks) == 3 and min(tasks) > 1


def test_state_outlives_batches_without_its_scene(spark, scratch, monkeypatch):
    monkeypatch.setattr(scene_state, "SNAPSHOT_BATCHES", 3)
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)

    def poses(scene, seq, distance):
        return [(scene, seq, now, "a", 0.0, 0.0, 0.0, 1.0, 1.0), (scene, seq + 1, now, "b", distance, 0.0, 0.0, 1.0, 1.0)]

    # Scene 1 stops in the first batch and drives on in the last.
    batches = [poses(1, 0, 1.0), *(poses(2, 2 * i, 9.0) for i in range(7)), poses(1, 9, 9.0)]
    for batch_id, rows in enumerate(batches):
        state = scene_state.remembered(spark, f"{scratch}/state", batch_id)
        decided = scene_state.decide_after(scene_state.new_poses(spark.createDataFrame(rows, POSE_SCHEMA), state), state)
        scene_state.remember(decided, state, f"{scratch}/state", batch_id)
    commands = decided.where("memory is null and command is not null").select("seq", "command").collect()
    assert [tuple(c) for c in commands] == [(10, "circle")]
    assert {r.scene: r.stopped for r in scene_state.remembered(spark, f"{scratch}/state").collect()} == {1: False, 2: False}


def test_distance_and_latest_streams_equal_batch(spark, sf_mid, scratch):
    os.makedirs(os.path.join(scratch, "all"))
    files = split_in_order(os.path.join(sf_mid, "pose_log.parquet"), os.path.join(scratch, "all"), 3, "seq", ["scene"])
    stage = os.path.join(scratch, "in")
    staged(files, stage, 3)
    poses = stream_jobs.read_stream(spark, stage, POSE_SCHEMA, max_files_per_trigger=1)
    stream_jobs.start_distance_stream(poses, os.path.join(scratch, "d"), os.path.join(scratch, "dc"))
    got = spark.read.schema("scene bigint, seq bigint, key string, distance float").parquet(os.path.join(scratch, "d")).drop("batch_id")
    want = pose_jobs.measured(spark, sf_mid).select("scene", "seq", "key", "distance")
    assert_same(got, spark_rows(want), "distance stream vs batch")

    stream_jobs.start_latest_pose_stream(poses, os.path.join(scratch, "l"), os.path.join(scratch, "lc"))
    updates = spark.read.parquet(os.path.join(scratch, "l"))
    latest = updates.groupBy("scene", "key").agg({"seq": "max"}).count()
    assert latest == pose_jobs.latest_poses(spark, sf_mid).count()


def test_broker_monitor_stream_equals_batch(spark, sf_mid, scratch):
    from gapwatch.plans.monitor_jobs import broker_monitor

    got = stream_jobs.broker_monitor_stream(spark, sf_mid)
    want = broker_monitor(spark, sf_mid)
    assert_same(got, spark_rows(want), "broker monitor stream vs batch")


def test_latest_pose_stream_restart_changes_nothing(spark, sf_mid, scratch):
    os.makedirs(os.path.join(scratch, "all"))
    files = split_in_order(os.path.join(sf_mid, "pose_log.parquet"), os.path.join(scratch, "all"), 3, "seq", ["scene"])
    stage = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        poses = stream_jobs.read_stream(spark, stage, POSE_SCHEMA, max_files_per_trigger=1)
        stream_jobs.start_latest_pose_stream(poses, out, ckpt)

    staged(files, stage, 1)
    run()
    staged(files, stage, 3)
    run()
    run()
    updates = spark.read.parquet(out)
    newest = updates.groupBy("scene", "key").agg({"seq": "max"}).withColumnRenamed("max(seq)", "seq")
    final = updates.join(newest, ["scene", "key", "seq"]).select("scene", "key", "seq", "ts", "x", "y").distinct()
    want = pose_jobs.latest_poses(spark, sf_mid).select("scene", "key", "seq", "ts", "x", "y")
    assert_same(final, spark_rows(want), "latest pose stream vs batch")


def test_rate_windows_count_poses_that_come_days_late(spark, scratch):
    base = dt.datetime(2026, 5, 4, 12, 0, tzinfo=dt.timezone.utc)

    def pose(seq, minutes):
        return (1, seq, base + dt.timedelta(minutes=minutes), "a", 1.0, 1.0, 0.0, 1.0, 1.0)

    # Made-up poses: the newest come first, later files are days late and repeat some.
    files = [
        [pose(70_000, 7000.5), pose(70_001, 7000.9)],
        [pose(3, 6.5), pose(4, 6.9), pose(70_000, 7000.5)],
        [pose(1, 0.5), pose(2, 6.1), pose(4, 6.9), pose(70_002, 7000.1)],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, POSE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        if i != 1:  # the second and third file are two micro-batches of one run
            poses = stream_jobs.read_stream(spark, f"{scratch}/in/*", POSE_SCHEMA, max_files_per_trigger=1)
            stream_jobs.start_pose_rate_stream(poses, f"{scratch}/out", f"{scratch}/checkpoint")
    last = spark.read.parquet(f"{scratch}/out").groupBy("window_start").agg(F.max("poses").alias("poses")).orderBy("window_start")
    assert [r.poses for r in last.collect()] == [1, 3, 3]


def test_archive_keeps_a_partition_ten_hours_behind(spark, scratch):
    now = dt.datetime(2026, 5, 4, 12, 0, tzinfo=dt.timezone.utc)

    def record(partition, offset, hours):
        return (b"k", b"v", "t", partition, offset, now - dt.timedelta(hours=hours), None)

    # Made-up records: the second file is late throughout and repeats one of the first.
    batches = [[record(0, i, 0) for i in range(5)], [record(1, i, 10) for i in range(5)] + [record(0, 3, 0)]]
    stage = os.path.join(scratch, "in")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(stage, str(i)))
        records = stream_jobs.read_stream(spark, os.path.join(stage, "*"), RECORD_SCHEMA)
        stream_jobs.start_command_archive(records, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert got == [(p, i) for p in (0, 1) for i in range(5)]


def test_streams_read_a_table_that_is_a_folder(spark, sf_small, scratch):
    spark.read.parquet(f"{sf_small}/pose_log.parquet").repartition(3).write.parquet(f"{scratch}/pose_log.parquet")
    got = stream_jobs.distance_stream(spark, scratch)
    assert_same(got, spark_rows(stream_jobs.distance_stream(spark, sf_small)), "folder vs file")


def test_restarted_monitor_remembers_what_poses_imply(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    audit = stream_jobs.state_audit(spark, folder).cache()
    expected = pose_jobs.scene_states(spark, folder).select("scene", "stopped", "band", "first_key", "second_key")
    assert audit.agg(F.max("differences")).first()[0] == 0
    assert_same(audit.drop("differences"), spark_rows(expected), "remembered state")


def test_changed_memory_shows(spark):
    state = "scene long, stopped boolean, band string, key string"
    held = spark.createDataFrame([(1, True, "red", "a"), (1, True, "red", "b"), (2, False, "green", "a"), (3, False, "green", "a")], state)
    wanted = [(1, True, "red", "a", "b"), (2, True, "green", "a", "c"), (4, False, "green", "a", None)]
    expected = spark.createDataFrame(wanted, "scene long, stopped boolean, band string, first_key string, second_key string")
    found = stream_jobs.state_differences(held, expected).collect()
    assert {r.scene: r.differences for r in found} == {1: 0, 2: 2, 3: 4, 4: 4}


def test_run_metrics_have_a_row_for_each_batch(spark, sf_small):
    metrics = stream_jobs.run_metrics(spark, sf_small)
    assert metrics.columns[0] == "batch_id" and len(set(metrics.columns)) == len(metrics.columns)
    rows = metrics.collect()
    assert sorted(r.batch_id for r in rows) == [0, 1]
    assert sum(r.poses for r in rows) == pose_jobs.distinct_poses(spark, sf_small).count()


def test_monitor_reads_each_micro_batch_once(spark, scratch, monkeypatch):
    read, new_poses = spark.sparkContext.accumulator(0), stream_jobs.new_poses

    def counted(poses, state):
        def count(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        fresh = new_poses(poses, state)
        return fresh.mapInArrow(count, fresh.schema)

    monkeypatch.setattr(stream_jobs, "new_poses", counted)
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    for i in range(3):
        rows = [(1, 10 * i + n, now, "ab"[n % 2], float(n), 0.0, 0.0, 1.0, 1.0) for n in range(10)]
        spark.createDataFrame(rows, POSE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = stream_jobs.read_stream(spark, f"{scratch}/in/*", POSE_SCHEMA)
        stream_jobs.start_monitor_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint")
        assert read.value == 10 * (i + 1)


def test_micro_batches_take_the_sessions_partitions_and_only_needed_columns(spark, scratch):
    seen = []

    def write(decided, batch_id):
        seen.append((decided.sparkSession.conf.get("spark.sql.shuffle.partitions"), set(decided.columns)))

    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(1, n, now, "ab"[n % 2], float(n), 0.0, 0.0, 1.0, 1.0) for n in range(10)]
    spark.createDataFrame(rows, POSE_SCHEMA).write.parquet(f"{scratch}/in")
    stream = stream_jobs.read_stream(spark, f"{scratch}/in", POSE_SCHEMA)
    stream_jobs.run_monitor_stream(stream, write, f"{scratch}/checkpoint", columns=["scene", "seq", "distance"])
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(partitions) != spark.sparkContext.defaultParallelism
    assert seen == [(partitions, {"distance", *scene_state.REMEMBERED_COLUMNS})]
