"""Plan shape of the batch monitor: JVM only, pruned scan, pushed filters,
and no shuffle of pose rows other than by (scene, block)."""

import re

from gapwatch.operators.reports import fleet_commands, robot_spans
from gapwatch.plans import pose_jobs


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monitor_plan_shape(spark, sf_mid):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(pose_jobs.movement_commands(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "theta" not in plan and "linear_velocity" not in plan, "scan must read only the needed columns"
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert {"IsNotNull(scene)", "IsNotNull(seq)", "IsNotNull(key)"} <= {f.strip() for f in pushed.split(",")}
    exchanges = re.findall(r"(?<!Broadcast)Exchange (\w+)\(([^)]*)\)", plan)
    assert exchanges
    for kind, keys in exchanges:
        assert kind == "hashpartitioning", kind
        cols = [re.sub(r"#\d+L?", "", k).strip() for k in keys.split(",")[:-1]]
        assert sorted(cols) in (["block", "scene"], ["scene"]), cols
    # The window that drops copies of poses is planned once: they are sorted for one reader only.
    assert len(re.findall(r"Window \[row_number\(\)[^\n]*_copy", plan)) == 1
    # The shuffle of pose rows is planned once and reused by every branch.
    assert "ReusedExchange" in plan


def test_block_windows_share_one_sort(spark, sf_mid):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(pose_jobs.peer_keys(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    row_sorts = [line for line in plan.splitlines() if "Sort [scene" in line and "seq" in line]
    assert len(row_sorts) == 1, row_sorts


def plan_without_broadcasts(spark, df):
    """The plan of ``df()`` when no side of a join is small."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return physical_plan(df())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_near_misses_never_gather_a_scene_in_one_task(spark, sf_small):
    plan = plan_without_broadcasts(spark, lambda: pose_jobs.missed_near_misses(spark, sf_small))
    assert "SortMergeJoin" in plan
    assert not re.search(r"SortMergeJoin \[scene#\d+L?\],", plan), "poses are joined by scene alone"


def test_fleet_commands_never_gather_a_scene_in_one_task(spark, sf_small):
    plan = plan_without_broadcasts(spark, lambda: fleet_commands(pose_jobs.poses(spark, sf_small)))
    assert "SortMergeJoin" in plan
    assert not re.search(r"SortMergeJoin \[scene#\d+L?\],", plan), "poses are joined by scene alone"


def test_scene_states_run_the_pose_windows_once(spark, sf_small):
    plan = plan_without_broadcasts(spark, lambda: pose_jobs.scene_states(spark, sf_small))
    assert len(re.findall(r"Window \[row_number\(\)[^\n]*_copy", plan)) == 1


def test_halts_are_built_from_poses_decided_once(spark, sf_small):
    count = lambda df: len(re.findall(r"Window \[row_number\(\)[^\n]*_copy", plan_without_broadcasts(spark, df)))
    decided = count(lambda: pose_jobs.decided(spark, sf_small))
    assert count(lambda: robot_spans(pose_jobs.decided(spark, sf_small))) == decided
