"""Streaming jobs: checkpointed, restartable, with idempotent sinks.

Each job reads its table as a stream (a Kafka topic works the same way
through ``gapwatch.sources``), runs until the available input is consumed
(``availableNow``), and returns the final result read from its sink.  A run
resumes from its checkpoint: file sinks commit per batch, and
``foreachBatch`` sinks overwrite one folder per batch id, so a retried or
replayed batch adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.config import POSE_SCHEMA_ID, POSE_SUBJECT, MonitorParams
from gapwatch.functions.binary import upper_hex
from gapwatch.operators.ingest import (
    decode_poses,
    framed_poses,
    landed_records,
    parse_envelopes,
    registered_ids,
    rejected,
    with_frame_check,
)
from gapwatch.operators.sinks import in_scene_order, write_records
from gapwatch.operators.transitions import decide_kept, emissions
from gapwatch.plans.monitor_jobs import monitor_records, read_emitted, tap_columns
from gapwatch.plans.pose_jobs import poses, scene_states, table
from gapwatch.schemas import BRIDGED_SCHEMA, LANDED_SCHEMA, POSE_COLUMNS, POSE_SCHEMA, RECORD_SCHEMA
from gapwatch.session import run_dir
from gapwatch.sources.broker import read_registry
from gapwatch.streaming.landed import near_values, not_landed, write_places
from gapwatch.streaming.monitor import latest_pose_updates, pose_rate
from gapwatch.streaming.scene_state import (
    REMEMBERED_COLUMNS,
    decide_after,
    new_poses,
    remember,
    remembered,
    touched,
    turns_after,
    with_memory,
)
from gapwatch.streaming.silence import PRESENCE_SCHEMA, SILENCE_LIMIT, alarm_changes, merge_presences, presences, silences

EMISSION_COLUMNS = ["scene", "seq", "key", "distance", "kind", "value"]


def read_stream(
    spark: SparkSession, folder: str, schema, name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of a folder as a stream with a fixed schema; ``name``
    picks one table, a file or a folder ``<name>.parquet``, out of a shared one."""
    reader = spark.readStream.schema(schema)
    if name:
        # A pattern, as a path that is none must be a folder.
        folder = f"{folder}/{name}.parque[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def run_query(
    writer, checkpoint: str, spark: SparkSession, state_partitions: int | None = None, trigger: dict | None = None
):
    """Start a query; by default on all available input, and wait for its end.

    With a ``trigger``, such as ``{"processingTime": "10 seconds"}``, the query
    runs on until it is stopped, and is returned at once.

    Aggregation state lives in RocksDB, off the heap, split into ``state_partitions``
    partitions: by default the cluster's parallelism.  The number is fixed by
    a checkpoint's first run.  A started query keeps its own copy of the
    session settings, so the caller's settings are restored right after.
    """
    wanted = {
        PROVIDER_CONF: ROCKSDB_PROVIDER,
        PARTITIONS_CONF: str(state_partitions or spark.sparkContext.defaultParallelism),
    }
    previous = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    if trigger:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --- monitor ---------------------------------------------------------------------------


def write_emissions(
    decided_batch: DataFrame,
    out: str,
    batch_id: int,
    params: MonitorParams | None = None,
    fmt: str = "parquet",
    sink_options: dict | None = None,
) -> None:
    """Write one micro-batch of emissions as framed records, both topics in
    one write.  Files replace what an earlier attempt of this batch wrote; Kafka
    may see a retried batch twice."""
    recs = in_scene_order(monitor_records(emissions(decided_batch), params or MonitorParams()), fmt)
    write_records(recs, f"{out}/batch_id={batch_id}", fmt, sink_options, mode="overwrite")


def state_folder(checkpoint: str) -> str:
    """Where a monitor keeps what it remembers of each scene."""
    return f"{checkpoint}/scene-state"


def run_monitor_stream(
    poses: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    params: MonitorParams | None = None,
    trigger: dict | None = None,
    columns: Sequence[str] | None = None,
):
    """Decide a pose stream and give each decided micro-batch to ``write``.

    Input must arrive in seq order per scene across micro-batches; a pose at or
    below a scene's last seq is a redelivery and is dropped.  ``columns`` are those
    that ``write`` needs, by default all; tasks sort and keep no others, except for
    what is remembered.

    No aggregation state is held, so micro-batches are shuffled into as many
    partitions as the session sets for any job, not one for each core.
    """
    params, folder = params or MonitorParams(), state_folder(checkpoint)
    partitions = int(poses.sparkSession.conf.get(PARTITIONS_CONF))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        state = remembered(df.sparkSession, folder, batch_id)
        fresh = new_poses(df, state).persist()
        decided = decide_after(fresh, state, params.stop, params.warn, params.block_span)
        if columns is not None:
            decided = decided.select(*dict.fromkeys([*columns, *REMEMBERED_COLUMNS]))
        decided = decided.persist()
        try:
            write(decided.where("memory is null"), batch_id)
            remember(decided, state, folder, batch_id)
        finally:
            decided.unpersist()
            fresh.unpersist()

    return run_query(poses.writeStream.foreachBatch(write_batch), checkpoint, poses.sparkSession, partitions, trigger)


def start_monitor_stream(
    poses: DataFrame,
    out: str,
    checkpoint: str,
    params: MonitorParams | None = None,
    fmt: str = "parquet",
    sink_options: dict | None = None,
    trigger: dict | None = None,
):
    """Run the streaming monitor on a pose stream into ``out``, or into the
    topics of a broker with ``fmt="kafka"`` and its options.

    Without a ``trigger`` it ends with the available input; with one it keeps
    running (see ``run_query``).  The metrics of each micro-batch are added to a
    table of their own, ``<out>-metrics``.
    """
    params, folder = params or MonitorParams(), state_folder(checkpoint)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        state = remembered(df.sparkSession, folder, batch_id)
        # Both are kept before they are put together, so that the source is read once.
        fresh = new_poses(df, state).persist()
        held = touched(state, fresh).persist()
        rows = with_memory(fresh, held)
        # The few turning points are kept before they are decided, so that the windows over all poses run once.
        turns = turns_after(rows, params.stop, params.warn, params.block_span).persist()
        every = decide_kept(turns).persist()
        try:
            decided = every.where("memory is null")
            write_emissions(decided, out, batch_id, params, fmt, sink_options)
            times = fresh.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            metrics = decided.agg(*tap_columns(F.col("run"))).crossJoin(times)
            metrics.write.mode("overwrite").parquet(f"{out}-metrics/batch_id={batch_id}")
            remember(every, state, folder, batch_id, rows)
        finally:
            every.unpersist()
            turns.unpersist()
            held.unpersist()
            fresh.unpersist()

    return run_query(poses.writeStream.foreachBatch(write_batch), checkpoint, poses.sparkSession, trigger=trigger)


def monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming monitor over the pose log: emissions as written."""
    base = run_dir(spark, "monitor-stream")
    poses = read_stream(spark, folder, POSE_SCHEMA, "pose_log")
    start_monitor_stream(poses, f"{base}/out", f"{base}/checkpoint")
    return read_emitted(spark, f"{base}/out").select(*EMISSION_COLUMNS)


def replayed_monitor(spark: SparkSession, folder: str) -> str:
    """Replay the pose log through the streaming monitor in two runs, the second
    restarted from the first one's checkpoint; returns their folder.

    Poses are landed in seq order, so that a replay shows what a monitor that was
    stopped on the way writes and remembers.
    """
    base, rows = run_dir(spark, "replayed-monitor"), poses(spark, folder)
    middle = rows.agg(F.percentile_approx("seq", 0.5)).first()[0] or 0
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        rows.where(part).write.mode("append").parquet(f"{base}/in")
        start_monitor_stream(read_stream(spark, f"{base}/in", POSE_SCHEMA), f"{base}/out", f"{base}/checkpoint")
    return base


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of a replayed monitor, one row per micro-batch."""
    metrics = spark.read.parquet(f"{replayed_monitor(spark, folder)}/out-metrics")
    return metrics.select("batch_id", *[c for c in metrics.columns if c != "batch_id"])


def state_differences(state: DataFrame, expected: DataFrame) -> DataFrame:
    """What a monitor remembers of each scene, and in how many of its four values
    that differs from ``expected``; a scene that one side lacks differs in all.

    ``state`` is read from the monitor's checkpoint (``scene_state.remembered``),
    ``expected`` comes from the poses (``pose_jobs.scene_states``).
    """
    values = ["stopped", "band", "first_key", "second_key"]
    held = state.groupBy("scene").agg(
        F.first("stopped").alias("stopped"), F.first("band").alias("band"), F.min("key").alias("first_key"),
        F.when(F.count("key") > 1, F.max("key")).alias("second_key"), F.lit(True).alias("held"),
    )
    wanted = expected.select("scene", F.struct(*values).alias("wanted"))
    both = held.join(wanted, "scene", "full")
    differing = sum(((~F.col(v).eqNullSafe(F.col(f"wanted.{v}"))).cast("long") for v in values), F.lit(0))
    missing = F.col("held").isNull() | F.col("wanted").isNull()
    return both.select("scene", *values, F.when(missing, len(values)).otherwise(differing).cast("long").alias("differences"))


def state_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a monitor that was stopped and restarted remembers what the poses imply."""
    state = remembered(spark, state_folder(f"{replayed_monitor(spark, folder)}/checkpoint"))
    return state_differences(state, scene_states(spark, folder))


def publish_stream(
    spark: SparkSession, folder: str, trigger: dict | None = None, fmt: str = "parquet", sink_options: dict | None = None
):
    """Publish the monitor's command and colour records as poses arrive.

    Returns the records as published once the available input has ended.  With a
    ``trigger`` the service runs on, and its running query is returned; with
    ``fmt="kafka"`` too, as the records are then in the broker's topics.
    """
    base = run_dir(spark, "monitor-service")
    poses = read_stream(spark, folder, POSE_SCHEMA, "pose_log")
    query = start_monitor_stream(
        poses, f"{base}/out", f"{base}/checkpoint", fmt=fmt, sink_options=sink_options, trigger=trigger
    )
    if trigger or fmt == "kafka":
        return query
    return read_emitted(spark, f"{base}/out").select("topic", "scene", "seq", "key", upper_hex("payload").alias("value_hex"))


def start_distance_stream(poses: DataFrame, out: str, checkpoint: str):
    """One distance per arriving pose, one folder per batch id."""

    columns = ["scene", "seq", "key", "distance"]

    def write(decided: DataFrame, batch_id: int) -> None:
        decided.select(*columns).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return run_monitor_stream(poses, write, checkpoint, columns=columns)


def distance_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "distance-stream")
    start_distance_stream(read_stream(spark, folder, POSE_SCHEMA, "pose_log"), f"{base}/out", f"{base}/checkpoint")
    written = spark.read.schema("scene bigint, seq bigint, key string, distance float").parquet(f"{base}/out")
    return written.drop("batch_id")


# --- latest pose and rates -------------------------------------------------------------------


def start_latest_pose_stream(poses: DataFrame, out: str, checkpoint: str):
    """Updated latest poses per micro-batch, one folder per batch id."""
    updates = latest_pose_updates(poses)
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    )
    return run_query(writer, checkpoint, poses.sparkSession)


def latest_pose_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final latest pose per robot: the newest of all emitted updates."""
    base = run_dir(spark, "latest-stream")
    start_latest_pose_stream(read_stream(spark, folder, POSE_SCHEMA, "pose_log"), f"{base}/out", f"{base}/checkpoint")
    updates = spark.read.parquet(f"{base}/out").drop("batch_id")
    newest = F.max(F.struct("seq", "ts", "x", "y")).alias("_p")
    return updates.groupBy("scene", "key").agg(newest).select(
        "scene", "key", "_p.seq", "_p.ts", "_p.x", "_p.y"
    )


RATE_SCHEMA = "scene bigint, window_start timestamp, window_end timestamp, poses bigint, batch_id bigint"


def start_pose_rate_stream(poses: DataFrame, out: str, checkpoint: str):
    """Counts of the windows that a micro-batch adds poses to, one folder per batch id.

    A window's new count is the last one written plus its new poses, so a pose
    counts however late it comes, and nothing is kept in memory between batches.
    """

    def land(fresh: DataFrame, batch_id: int) -> None:
        counts = pose_rate(fresh)
        if batch_id > 0:
            added = counts.persist()
            known = fresh.sparkSession.read.schema(RATE_SCHEMA).parquet(out)
            known = known.where((F.col("batch_id") < batch_id) & near_values(added, "window_start"))
            # Counts only grow, so the largest is the last.
            window = ["scene", "window_start", "window_end"]
            last = known.groupBy(*window).agg(F.max("poses").alias("before"))
            counts = added.join(last, window, "left").select(*window, (F.col("poses") + F.coalesce("before", F.lit(0))).alias("poses"))
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    placed = poses.select("scene", "seq", "ts").where("scene is not null and seq is not null")
    return land_new_records(placed, land, f"{out}-places", checkpoint, ["scene"], "seq")


def pose_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "pose-rate")
    start_pose_rate_stream(read_stream(spark, folder, POSE_SCHEMA, "pose_log"), f"{base}/out", f"{base}/checkpoint")
    return (
        spark.read.schema(RATE_SCHEMA).parquet(f"{base}/out")
        .groupBy("scene", "window_start", "window_end")
        .agg(F.max("poses").alias("poses"))
    )


def start_silence_stream(poses: DataFrame, out: str, checkpoint: str, limit: int = SILENCE_LIMIT):
    """Raise an alarm for each robot that is silent for more than ``limit`` seconds.

    Every micro-batch writes how the alarms change, one folder per batch id under
    ``out``.  When the robots were heard is kept beside the checkpoint, and a
    repeated batch starts from the same state, so no alarm is raised twice.
    """
    heard = presence_folder(checkpoint)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        before = read_presences(spark, heard, batch_id - 1)
        now = merge_presences(before.unionByName(presences(df, limit)), limit)
        now.write.mode("overwrite").parquet(f"{heard}/batch_id={batch_id}")
        changes = alarm_changes(silences(before, limit), silences(read_presences(spark, heard, batch_id), limit))
        changes.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return run_query(poses.writeStream.foreachBatch(write_batch), checkpoint, poses.sparkSession)


def presence_folder(checkpoint: str) -> str:
    return f"{checkpoint}/presences"


def read_presences(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """When robots were heard, as of a batch; by default the last one."""
    if batch_id is not None and batch_id < 0:
        return spark.createDataFrame([], PRESENCE_SCHEMA).drop("batch_id")
    rows = spark.read.schema(PRESENCE_SCHEMA).parquet(folder)
    if batch_id is None:
        batch_id = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")


def silence_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """All silences of the pose log, as its stream leaves them."""
    checkpoint = f"{run_dir(spark, 'silence-stream')}/checkpoint"
    start_silence_stream(read_stream(spark, folder, POSE_SCHEMA, "pose_log"), f"{checkpoint}-alarms", checkpoint)
    return silences(read_presences(spark, presence_folder(checkpoint)))


# --- ingest -------------------------------------------------------------------------------


def land_new_records(
    records: DataFrame,
    land: Callable[[DataFrame, int], None],
    places: str,
    checkpoint: str,
    group: Sequence[str] = ("topic", "partition"),
    number: str = "offset",
):
    """Give every record to ``land`` once, however late or often it arrives.

    Records are known by their ``number`` in a ``group``.  Per micro-batch, copies
    are dropped and records that earlier batches landed are left out; ``places``
    is the folder that remembers them.
    """
    group = list(group)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        batch = df.dropDuplicates([*group, number]).persist()
        try:
            fresh = not_landed(batch, places, batch_id, group, number)
            land(fresh, batch_id)
            write_places(fresh, places, batch_id, group, number)
        finally:
            batch.unpersist()

    return run_query(records.writeStream.foreachBatch(write_batch), checkpoint, records.sparkSession)


def start_pose_ingest_stream(records: DataFrame, known_ids: DataFrame, out: str, checkpoint: str):
    """Validate and decode a record stream into poses and rejects, per batch id."""

    def land(fresh: DataFrame, batch_id: int) -> None:
        landed = landed_records(with_frame_check(fresh, known_ids))
        landed.write.mode("overwrite").partitionBy("output").parquet(f"{out}/batch_id={batch_id}")

    return land_new_records(records, land, f"{out}-places", checkpoint)


def pose_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "pose-ingest-stream")
    known = registered_ids(read_registry(spark, table(folder, "schema_versions")), POSE_SUBJECT)
    records = read_stream(spark, folder, RECORD_SCHEMA, "pose_records")
    start_pose_ingest_stream(records, known, f"{base}/out", f"{base}/checkpoint")
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{base}/out")
    return landed.where(F.col("output") == "poses").select(*POSE_COLUMNS)


def start_envelope_ingest_stream(records: DataFrame, out: str, checkpoint: str):
    """Classify an envelope stream into positions, velocities and rejects."""

    def land(fresh: DataFrame, batch_id: int) -> None:
        parse_envelopes(fresh).write.mode("overwrite").partitionBy("kind").parquet(f"{out}/batch_id={batch_id}")

    return land_new_records(records, land, f"{out}-places", checkpoint)


def envelope_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    from gapwatch.plans.broker_jobs import ENVELOPE_COLUMNS

    base = run_dir(spark, "envelope-stream")
    records = read_stream(spark, folder, RECORD_SCHEMA, "pose_messages")
    start_envelope_ingest_stream(records, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(*ENVELOPE_COLUMNS)


def start_pose_bridge(
    records: DataFrame,
    out: str,
    checkpoint: str,
    schema_id: int = POSE_SCHEMA_ID,
    fmt: str = "parquet",
    sink_options: dict | None = None,
):
    """Turn a stream of JSON envelopes into framed pose records under ``out``, with
    those set aside beside them (``bridged`` tells them apart).

    With ``fmt="kafka"`` each landed batch is also sent to the pose topic; one
    that is retried may be sent twice.
    """

    def land(fresh: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch_id={batch_id}"
        framed = framed_poses(parse_envelopes(fresh), schema_id)
        framed.withColumn("bridged", F.col("payload").isNotNull()).write.mode("overwrite").partitionBy("bridged").parquet(path)
        if fmt == "kafka":
            landed = fresh.sparkSession.read.schema(BRIDGED_SCHEMA).parquet(path).where("bridged")
            sent = landed.withColumnsRenamed({"partition": "scene", "offset": "seq"})
            write_records(in_scene_order(sent, fmt), out, fmt, sink_options)

    return land_new_records(records, land, f"{out}-places", checkpoint)


def pose_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """JSON position envelopes as framed pose records for the monitor's input topic."""
    base = run_dir(spark, "pose-bridge")
    records = read_stream(spark, folder, RECORD_SCHEMA, "pose_messages")
    start_pose_bridge(records, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(BRIDGED_SCHEMA).parquet(f"{base}/out").where("bridged").select(
        "partition", "offset", "timestamp", "topic", "key", upper_hex("payload").alias("value_hex")
    )


def start_command_archive(records: DataFrame, out: str, checkpoint: str, landed_at: dt.datetime | None = None):
    """Land raw command records, undecoded, in a topic-partitioned table."""
    clock = F.lit(landed_at).cast("timestamp") if landed_at is not None else F.current_timestamp()

    def land(fresh: DataFrame, batch_id: int) -> None:
        archived = fresh.select(
            "topic", "partition", "offset",
            upper_hex("key").alias("key_hex"), upper_hex("value").alias("value_hex"),
            "timestamp", clock.alias("landed_at"),
        )
        archived.write.mode("overwrite").partitionBy("topic").parquet(f"{out}/batch_id={batch_id}")

    return land_new_records(records, land, f"{out}-places", checkpoint)


def command_archive(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "command-archive")
    records = read_stream(spark, folder, RECORD_SCHEMA, "command_records")
    start_command_archive(records, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(
        "topic", "partition", "offset", "key_hex", "value_hex", "timestamp", "landed_at"
    )



# --- broker monitor ------------------------------------------------------------------------


def start_broker_monitor_stream(records: DataFrame, known_ids, out: str, rejects_out: str, checkpoint: str):
    """Raw Avro pose records to framed command and colour records, as two
    checkpointed queries on one source: rejects with their reason to a table,
    and accepted frames decoded into the per-scene monitor.  Redeliveries
    are dropped by the monitor state (seq at or below the last one seen)."""

    def land(fresh: DataFrame, batch_id: int) -> None:
        rejects = rejected(with_frame_check(fresh, known_ids))
        rejects.write.mode("overwrite").parquet(f"{rejects_out}/batch_id={batch_id}")

    land_new_records(records, land, f"{rejects_out}-places", f"{checkpoint}/rejects")
    poses = decode_poses(with_frame_check(records, known_ids))
    return start_monitor_stream(poses, out, f"{checkpoint}/monitor")


def broker_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The broker monitor as a stream: framed records as written."""
    base = run_dir(spark, "broker-monitor-stream")
    known = registered_ids(read_registry(spark, table(folder, "schema_versions")), POSE_SUBJECT)
    records = read_stream(spark, folder, RECORD_SCHEMA, "pose_records")
    start_broker_monitor_stream(records, known, f"{base}/out", f"{base}/rejects", f"{base}/checkpoint")
    return read_emitted(spark, f"{base}/out").select(
        F.col("scene").cast("int").alias("partition"),
        F.col("seq").alias("offset"),
        "key",
        "topic",
        upper_hex("payload").alias("value_hex"),
    )
