"""Batch jobs over the pose log.

Each job takes a session and the folder holding the tables, reads
``pose_log`` with its explicit schema and returns a DataFrame.  They share
one plan shape: the poses are shuffled once by (scene, block), the peer and
decision windows run inside blocks, and the per-block carries are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.config import DEFAULT_BLOCK_SPAN, MOVEMENT_COMMANDS
from gapwatch.functions.geometry import band_rgb
from gapwatch.operators import reports
from gapwatch.operators.blocks import with_previous
from gapwatch.operators.peers import measure
from gapwatch.operators.transitions import decide, decide_turns, emissions
from gapwatch.sources.pose_log import read_poses


def table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def poses(spark: SparkSession, folder: str) -> DataFrame:
    return read_poses(spark, table(folder, "pose_log"))


def measured(spark: SparkSession, folder: str, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    return measure(poses(spark, folder), block_span)


def decided(spark: SparkSession, folder: str, block_span: int = DEFAULT_BLOCK_SPAN, **params) -> DataFrame:
    return decide(measured(spark, folder, block_span), **params)


def turns(spark: SparkSession, folder: str, block_span: int = DEFAULT_BLOCK_SPAN, **params) -> DataFrame:
    """Decisions at the poses where the monitor's state may change; all that emit are among them."""
    return decide_turns(measured(spark, folder, block_span), **params)


# --- canonical relation and lookups -------------------------------------------------


def distinct_poses(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical pose relation: one row per (scene, seq), as stored."""
    return read_poses(spark, table(folder, "pose_log"), distinct=True)


def latest_poses(spark: SparkSession, folder: str) -> DataFrame:
    """Last-write-wins pose of every (scene, key): the highest seq."""
    from gapwatch.operators.latest import latest_pose

    return latest_pose(poses(spark, folder))


def peer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per pose, the key it is measured against (null without peer)."""
    return measured(spark, folder).select("scene", "seq", "key", "peer_key")


def peer_poses(spark: SparkSession, folder: str) -> DataFrame:
    """Per pose, the peer's latest earlier pose: a backward as-of self-join."""
    return measured(spark, folder).select("scene", "seq", "key", "peer_key", "peer_seq", "peer_x", "peer_y")


def peer_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Per pose with a peer, the float32-rounded distance to it."""
    return (
        measured(spark, folder)
        .where(F.col("peer_key").isNotNull())
        .select("scene", "seq", "key", "peer_key", "distance")
    )


def unpaired_poses(spark: SparkSession, folder: str) -> DataFrame:
    """Poses with no peer yet, carrying the largest float32 as distance."""
    return (
        measured(spark, folder)
        .where(F.col("peer_key").isNull())
        .select("scene", "seq", "key", "distance")
    )


def pose_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per pose, its status band and RGB colour."""
    m = decided(spark, folder)
    rgb = band_rgb("band")
    return m.select("scene", "seq", "key", "distance", "band", rgb["r"].alias("r"), rgb["g"].alias("g"), rgb["b"].alias("b"))


def stamped_distances(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Per pose, its distance with the pose's own ts and one emission clock
    for the whole run (``now``, or the query's current timestamp)."""
    clock = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return measured(spark, folder).select("scene", "seq", "key", "distance", "ts", clock.alias("emitted_at"))


# --- commands and colours -------------------------------------------------------------


def movement_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Stop and circle commands in one relation, per scene in seq order:
    when did each scene have to stop, and when could it resume?"""
    return (
        turns(spark, folder)
        .where(F.col("command").isNotNull())
        .select("scene", "seq", "key", "distance", "command")
    )


def stop_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Poses that stopped their scene."""
    return turns(spark, folder).where(F.col("command") == "stop").select("scene", "seq", "key", "distance")


def resume_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Poses that resumed their scene with a circle command."""
    return turns(spark, folder).where(F.col("command") == "circle").select("scene", "seq", "key", "distance")


def color_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Status-colour changes, first pose of each scene included."""
    m = turns(spark, folder).where(F.col("color").isNotNull())
    rgb = band_rgb("color")
    return m.select(
        "scene", "seq", "key", "distance", "color", rgb["r"].alias("r"), rgb["g"].alias("g"), rgb["b"].alias("b")
    )


def movement_payloads(spark: SparkSession, folder: str, commands: dict | None = None) -> DataFrame:
    """Each emitted command with its Twist as six doubles."""
    commands = commands or MOVEMENT_COMMANDS
    m = turns(spark, folder).where(F.col("command").isNotNull())
    names = ["linear_x", "linear_y", "linear_z", "angular_x", "angular_y", "angular_z"]
    cols = []
    for i, name in enumerate(names):
        expr = None
        for cmd, twist in commands.items():
            v = F.lit(float(twist[i]))
            expr = F.when(F.col("command") == cmd, v) if expr is None else expr.when(F.col("command") == cmd, v)
        cols.append(expr.alias(name))
    return m.select("scene", "seq", "key", "command", *cols)


def monitor_emissions(spark: SparkSession, folder: str, stop: float = 3.0, warn: float = 4.0) -> DataFrame:
    """Every emission of the monitor with the given thresholds."""
    return emissions(turns(spark, folder, stop=stop, warn=warn))


def tuned_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor with a 2.5 m stop and a 5 m warning distance."""
    return monitor_emissions(spark, folder, stop=2.5, warn=5.0)


def arrival_order_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Emissions in arrival (seq) order, flagged where the triggering pose
    arrived late: stamped before the scene's previous pose, so it overwrote
    state that was newer by the clock."""
    m = with_previous(measured(spark, folder), ["scene"], {"prev_ts": F.col("ts")})
    m = decide_turns(m, extra=["prev_ts"])
    m = m.withColumn("late", F.coalesce(F.col("ts") < F.col("prev_ts"), F.lit(False)))
    return emissions(m, extra=("ts", "late"))


# --- reports ----------------------------------------------------------------------------


def episodes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stop_episodes(turns(spark, folder))


def red_band_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry of a scene into the red band until the colour changes again."""
    return reports.red_band_episodes(turns(spark, folder))


def block_profile(spark: SparkSession, folder: str, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Rows and blocks per scene at the block span the ordered scans use."""
    return reports.block_profile(poses(spark, folder), block_span)


def safety_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scene_summary(decided(spark, folder))


def robot_command_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.robot_counts(decided(spark, folder))


def band_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.band_occupancy(decided(spark, folder))


def pair_min_distance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pair_min_distance(measured(spark, folder))


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distance_histogram(measured(spark, folder))


def distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distance_quantiles(measured(spark, folder))


def active_robots(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_robots(poses(spark, folder))


def peer_staleness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peer_staleness(measured(spark, folder))


def travel_distance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.travel_distance(poses(spark, folder))


def late_poses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_poses(poses(spark, folder))


def scene_states(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scene_state(poses(spark, folder), turns(spark, folder))


SWEEP_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def threshold_sweep(spark: SparkSession, folder: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Stops and circles per scene under each stop threshold, from one pass."""
    return reports.threshold_sweep(measured(spark, folder), thresholds)


def missed_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Poses near some robot that the monitor did not measure them against."""
    robots = reports.earlier_robots(poses(spark, folder), least=3)
    return reports.missed_near_misses(measured(spark, folder), robots)


def stop_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Each halt of a robot: how far it still moved and when it was released."""
    return reports.stop_compliance(decided(spark, folder))
