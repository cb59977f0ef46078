"""End-to-end monitor jobs that write their outputs.

A run computes the monitor once and writes both record streams, movement and
colour, as one table partitioned by topic, so the plan runs once for both.
Results are read back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gapwatch.config import COLOR_TOPIC, DEFAULT_BLOCK_SPAN, MOVEMENT_TOPIC, MonitorParams
from gapwatch.functions.binary import upper_hex
from gapwatch.functions.time import on_day, utc_day
from gapwatch.operators import audits
from gapwatch.operators.ingest import envelope_poses
from gapwatch.operators.latest import latest_pose
from gapwatch.operators.peers import measure
from gapwatch.operators.reports import fleet_commands
from gapwatch.operators.sinks import emission_records, in_scene_order, write_records
from gapwatch.operators.transitions import decide, decide_turns, emissions
from gapwatch.plans import broker_jobs
from gapwatch.plans.pose_jobs import poses
from gapwatch.schemas import EMISSION_SCHEMA, EMITTED_RECORD_SCHEMA
from gapwatch.session import run_dir, stored
from gapwatch.sources.snapshot import merge_snapshot, read_snapshot

EMISSION_COLUMNS = ["scene", "seq", "key", "distance", "kind", "value"]


def tap_columns(run: Column | None = None) -> list[Column]:
    """Run metrics of a decided monitor: poses, poses without peer, stops,
    circles and emitted colours by value.  ``run`` is the number of poses that
    a row stands for, if not one."""

    def count_if(cond, each=1):
        return F.coalesce(F.sum(F.when(cond, each).otherwise(0)), F.lit(0)).cast("long")

    each = F.lit(1) if run is None else run
    return [
        count_if(F.lit(True), each).alias("poses"),
        count_if(F.col("peer_key").isNull(), each).alias("no_peer"),
        count_if(F.col("command") == "stop").alias("stops"),
        count_if(F.col("command") == "circle").alias("circles"),
        count_if(F.col("color") == "red").alias("reds"),
        count_if(F.col("color") == "yellow").alias("yellows"),
        count_if(F.col("color") == "green").alias("greens"),
    ]


def tap_metrics(decided: DataFrame, observation: Observation) -> DataFrame:
    """Attach run metrics to a decided monitor without changing its rows."""
    return decided.observe(observation, *tap_columns())


def monitor_records(emitted: DataFrame, params: MonitorParams) -> DataFrame:
    """Emissions as framed records, with the payloads and schema ids of a run."""
    return emission_records(
        emitted, params.commands, params.colors, params.twist_schema_id, params.color_schema_id
    )


def run_monitor(
    spark: SparkSession,
    pose_rows: DataFrame,
    out: str,
    params: MonitorParams | None = None,
    observation: Observation | None = None,
    fmt: str = "parquet",
    sink_options: dict | None = None,
) -> str:
    """Run the batch monitor on poses and write movement and colour records.

    The output table holds, per emission, scene, seq, key, distance, kind,
    value, the topic and the framed payload, in seq order per topic and scene
    within and across its files.
    """
    params = params or MonitorParams()
    measured = measure(pose_rows, params.block_span)
    if observation is None:
        decided = decide_turns(measured, params.stop, params.warn)
    else:
        # The metrics count all poses, not only those that emit.
        decided = tap_metrics(decide(measured, params.stop, params.warn), observation)
    # Stored once, so that dealing the records out does not repeat the monitor.
    emitted = stored(emissions(decided), "emissions")
    write_records(in_scene_order(monitor_records(emitted, params), fmt), out, fmt, sink_options, mode="overwrite")
    return out


def proximity_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The batch monitor over the pose log; both sinks written, emissions returned."""
    out = run_monitor(spark, poses(spark, folder), run_dir(spark, "monitor"))
    return read_emitted(spark, out).select(*EMISSION_COLUMNS)


def fleet_monitor(spark: SparkSession, folder: str, params: MonitorParams | None = None, out: str | None = None) -> DataFrame:
    """Stop and circle commands for each robot, judged by all others of its scene.

    They are written as keyed, framed records of the movement topic, in seq order
    per scene, and returned as written.
    """
    params = params or MonitorParams()
    commands = fleet_commands(poses(spark, folder), params.stop, params.block_span)
    emitted = stored(commands.withColumns({"kind": F.lit("movement"), "value": F.col("command")}), "fleet-commands")
    out = out or run_dir(spark, "fleet-monitor")
    write_records(in_scene_order(monitor_records(emitted, params)), out, mode="overwrite")
    return spark.read.schema(monitor_records(emitted, params).schema).parquet(out).select(*commands.columns)


def read_emitted(spark: SparkSession, out: str) -> DataFrame:
    """Written emissions; the schema is given, so that none at all can be read too."""
    return spark.read.schema(EMITTED_RECORD_SCHEMA).parquet(out)


def _topic_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    out = run_monitor(spark, poses(spark, folder), run_dir(spark, "monitor"))
    return (
        read_emitted(spark, out)
        .where(F.col("topic") == topic)
        .select("scene", "seq", "key", F.lit(topic).alias("topic"), upper_hex("payload").alias("value_hex"))
    )


def movement_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Movement records as written: keyed, framed Twist, hex-encoded."""
    return _topic_records(spark, folder, MOVEMENT_TOPIC)


def color_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Colour records as written: keyed, framed Color, hex-encoded."""
    return _topic_records(spark, folder, COLOR_TOPIC)


def monitored_broker_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the monitor emits on the accepted raw pose records, as written."""
    pose_rows = broker_jobs.accepted_poses(spark, folder)
    return read_emitted(spark, run_monitor(spark, pose_rows, run_dir(spark, "broker-monitor")))


def command_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Where recorded commands first depart from those recomputed from the raw poses."""
    expected = monitored_broker_records(spark, folder).select(
        "topic", F.col("scene").cast("int").alias("partition"), F.col("seq").alias("offset"), "key", F.col("payload").alias("value")
    )
    return audits.command_parity(expected, broker_jobs.records(spark, folder, "command_records"))


def broker_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Avro pose records to framed command and colour records.

    Frames are validated (rejects are written beside the poses), decoded,
    monitored per partition and encoded again.
    """
    return monitored_broker_records(spark, folder).select(
        F.col("scene").cast("int").alias("partition"),
        F.col("seq").alias("offset"),
        "key",
        "topic",
        upper_hex("payload").alias("value_hex"),
    )


def json_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor on position envelopes; velocity and rejected ones take no part."""
    # Written once: the monitor has several branches, each of which would parse again.
    pose_rows = stored(envelope_poses(broker_jobs.envelopes(spark, folder)), "envelope-poses")
    out = run_monitor(spark, pose_rows, run_dir(spark, "json-monitor"))
    return read_emitted(spark, out).select(
        F.col("scene").cast("int").alias("partition"),
        F.col("seq").alias("offset"),
        "key",
        "distance",
        "kind",
        "value",
    )


def export_envelopes(
    spark: SparkSession,
    folder: str,
    message_type: str = "turtlesim/msg/Pose",
    out: str | None = None,
) -> DataFrame:
    """Typed poses as keyed JSON position envelopes with a type header.

    Written as broker records (key, value, headers) and returned with scene,
    seq, key, header_type and the JSON text.
    """
    from gapwatch.sources.pose_log import distinct_poses

    rows = distinct_poses(poses(spark, folder))
    payload = F.struct(
        F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
        F.lit(0.0).alias("theta"),
        F.lit(1.0).alias("linear_velocity"),
        F.lit(1.0).alias("angular_velocity"),
    )
    meta = F.struct(
        F.col("key").alias("mapping"), F.lit("positions").alias("source"), F.lit(message_type).alias("type")
    )
    value = F.to_json(F.struct(payload.alias("payload"), meta.alias("metadata")))
    exported = rows.select("scene", "seq", "key", F.lit("position").alias("header_type"), value.alias("value"))
    out = out or run_dir(spark, "envelope-export")
    exported.select(
        "scene",
        "seq",
        F.col("key").cast("binary").alias("record_key"),
        F.col("value").cast("binary").alias("record_value"),
        F.array(F.struct(F.lit("type").alias("key"), F.lit(bytearray(b"position")).alias("value"))).alias("headers"),
    ).write.mode("overwrite").parquet(out)
    landed = spark.read.parquet(out)
    return landed.select(
        "scene",
        "seq",
        F.col("record_key").cast("string").alias("key"),
        F.lit("position").alias("header_type"),
        F.col("record_value").cast("string").alias("value"),
    )


BACKFILL_DAY = dt.date(2026, 5, 6)


def backfill_day(spark: SparkSession, folder: str, day: dt.date = BACKFILL_DAY, out: str | None = None) -> DataFrame:
    """Recompute one UTC day of monitor output with state from all earlier
    poses and overwrite only that day's partition of the output table."""
    out = out or run_dir(spark, "backfill")
    decided = decide_turns(measure(poses(spark, folder), DEFAULT_BLOCK_SPAN))
    day_rows = emissions(decided.where(on_day("ts", day))).select(*EMISSION_COLUMNS)
    # The day's folder is overwritten by itself, so a day without emissions ends up empty.
    path = f"{out}/day={day}"
    day_rows.sortWithinPartitions("scene", "seq").write.mode("overwrite").parquet(path)
    return spark.read.schema(EMISSION_SCHEMA).parquet(path)


def latest_pose_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest-pose snapshot by merging the pose log day by day,
    newest day first; poses without a time stamp are merged last."""
    snapshot_dir = run_dir(spark, "latest-snapshot")
    rows = poses(spark, folder)
    # One date per day of the log; each day's merge then reads that day only.
    days = [r.day for r in rows.select(utc_day("ts").alias("day")).distinct().orderBy(F.desc("day")).collect()]
    if not days:
        return latest_pose(rows)
    for version, day in enumerate(days):
        merge_snapshot(spark, snapshot_dir, rows.where(on_day("ts", day)), version)
    return read_snapshot(spark, snapshot_dir, len(days) - 1)


def stream_taps(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitor with observed metrics and report them as one row."""
    observation = Observation("monitor_taps")
    run_monitor(spark, poses(spark, folder), run_dir(spark, "monitor-taps"), observation=observation)
    metrics = observation.get
    names = ["poses", "no_peer", "stops", "circles", "reds", "yellows", "greens"]
    return spark.createDataFrame([tuple(int(metrics[n]) for n in names)], ", ".join(f"{n} bigint" for n in names))

