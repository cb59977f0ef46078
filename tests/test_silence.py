"""Alarms for silent robots, from poses that come in any order."""

import datetime as dt

from gapwatch.plans import stream_jobs
from gapwatch.schemas import POSE_SCHEMA
from gapwatch.streaming.silence import silences
from tests.frames import assert_same, spark_rows

START = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)


def pose(seq, key, minute):
    return (1, seq, START + dt.timedelta(minutes=minute), key, float(seq), 0.0, 0.0, 1.0, 1.0)


def test_late_poses_correct_alarms_once(spark, scratch):
    """Made-up poses; each file is a run of its own, restarted from the checkpoint."""
    files = [
        ([pose(1, "a", 0), pose(2, "b", 0), pose(3, "b", 5)], []),  # exactly the limit is no silence
        ([pose(4, "b", 9)], [("a", 0, "raised")]),
        ([pose(4, "b", 9)], []),  # a redelivery
        ([pose(5, "a", 20), pose(6, "b", 13)], [("a", 0, "ended"), ("b", 13, "raised")]),
        ([pose(7, "a", 10), pose(8, "b", 17)], [("a", 0, "ended"), ("a", 10, "raised"), ("b", 13, "withdrawn")]),
    ]
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    for i, (rows, expected) in enumerate(files):
        spark.createDataFrame(rows, POSE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream_jobs.start_silence_stream(stream_jobs.read_stream(spark, f"{scratch}/in/*", POSE_SCHEMA), out, checkpoint)
        found = spark.read.parquet(f"{out}/batch_id={i}").selectExpr("key", "unix_seconds(last_ts) AS s", "change").collect()
        assert sorted((r.key, (r.s - START.timestamp()) / 60, r.change) for r in found) == expected
    final = silences(stream_jobs.read_presences(spark, stream_jobs.presence_folder(checkpoint)))
    assert sorted((r.key, r.x) for r in final.collect()) == [("a", 1.0), ("a", 7.0)]


def test_order_of_files_does_not_matter(spark, sf_small, scratch):
    poses = spark.read.parquet(f"{sf_small}/pose_log.parquet")
    poses.repartition(3, "seq").write.parquet(f"{scratch}/in")
    stream = stream_jobs.read_stream(spark, f"{scratch}/in", POSE_SCHEMA, max_files_per_trigger=1)
    stream_jobs.start_silence_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    found = silences(stream_jobs.read_presences(spark, stream_jobs.presence_folder(f"{scratch}/checkpoint")))
    assert_same(found, spark_rows(stream_jobs.silence_alarms(spark, sf_small)), "any order")
