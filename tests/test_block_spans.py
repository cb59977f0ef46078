"""The ordered scans give the same answer whatever the block span: with
small spans every scene of the data is cut into many blocks, and the carry
between blocks must reproduce the whole-scene result."""

import datetime as dt
import os
import random

import duckdb
import pytest

from gapwatch.operators import reports
from gapwatch.operators.peers import measure
from gapwatch.plans import pose_jobs, sql
from gapwatch.schemas import POSE_SCHEMA
from tests.frames import assert_same, duck_connection, duck_rows


@pytest.mark.parametrize("span", [97])
def test_previous_pose_reports_with_small_blocks(spark, sf_mid, span):
    con = duck_connection(sf_mid)
    poses = pose_jobs.poses(spark, sf_mid)
    assert_same(reports.travel_distance(poses, span), duck_rows(con, sql.load("travel_distance")), "travel")
    assert_same(reports.late_poses(poses, span), duck_rows(con, sql.load("late_poses")), "late poses")


def test_sweep_and_near_misses_with_small_blocks(spark, sf_mid):
    con = duck_connection(sf_mid)
    measured = pose_jobs.measured(spark, sf_mid, block_span=97)
    swept = reports.threshold_sweep(measured, sql.SWEEP_THRESHOLDS)
    assert_same(swept, duck_rows(con, sql.threshold_sweep()), "threshold sweep")
    robots = reports.earlier_robots(measured, 3, block_span=97)
    missed = reports.missed_near_misses(measured, robots)
    assert_same(missed, duck_rows(con, sql.load("missed_near_misses")), "near misses")


def test_fleets_of_many_robots(spark, scratch):
    """Scenes of up to 21 robots, in blocks of 16 poses."""
    r = random.Random(5)
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    where = [0.5 * i for i in range(30)] + [3.0, float("nan")]
    names = [f"robot-{i}" for i in range(21)]
    # Made-up poses; the robots of a scene join one after another.
    rows = [
        (scene, i, now, r.choice(names[: min(robots, 2 + i // 8)]), r.choice(where), r.choice(where), 0.0, 1.0, 1.0)
        for scene, robots in enumerate([1, 2, 3, 8, 9, 16, 17, 21])
        for i in range(250)
    ]
    poses = spark.createDataFrame(rows, POSE_SCHEMA)
    poses.write.parquet(f"{scratch}/pose_log.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pose_log AS SELECT * FROM read_parquet('{scratch}/pose_log.parquet/*.parquet')")
    missed = reports.missed_near_misses(measure(poses, 16), reports.earlier_robots(poses, 3, 16))
    assert_same(missed, duck_rows(con, sql.load("missed_near_misses")), "near misses")
    commands = reports.fleet_commands(poses, block_span=16)
    assert_same(commands, duck_rows(con, sql.load("fleet_commands")), "fleet commands")


def test_many_blocks_per_scene(spark, sf_mid):
    blocks = pose_jobs.measured(spark, sf_mid, block_span=97).select("scene", "block").distinct().count()
    scenes = pose_jobs.poses(spark, sf_mid).select("scene").distinct().count()
    assert blocks > 20 * scenes
    assert os.path.isdir(sf_mid)
