"""What the running monitor remembers of each scene between micro-batches.

A micro-batch is decided by the batch operators, block by block, so a scene of
any size is spread over many tasks.  What earlier batches left behind is small:
the latest poses of a scene's two smallest robot keys, which decide peers, the
stopped flag, the last band and the last seq.  These poses join the batch as
rows in front of it, carrying flag and band, and every operator works as if it
had read the scene from its first pose.

The state lies in a table beside the query's checkpoint, one folder per batch
id.  A batch writes the scenes it touched, and every few batches all of them, so
that only a few folders are read.  A repeated batch starts from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.config import DEFAULT_BLOCK_SPAN, STOP_THRESHOLD, WARN_THRESHOLD
from gapwatch.functions.geometry import movement_signal, proximity_band
from gapwatch.operators.blocks import BLOCK
from gapwatch.operators.peers import measure
from gapwatch.operators.transitions import decide_signals, signal_turns
from gapwatch.schemas import POSE_COLUMNS, SCENE_STATE_SCHEMA

#: Every so many batches, all scenes are written.
SNAPSHOT_BATCHES = 16

STATE_COLUMNS = [f.name for f in SCENE_STATE_SCHEMA if f.name != "batch_id"]

#: What ``next_state`` reads of decided poses.
REMEMBERED_COLUMNS = ["scene", "seq", "key", "ts", "x", "y", "stopped", "band", "memory"]


def remembered(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The state of every scene after all batches, or those with ids below ``before``."""
    if before == 0:
        # The condition tells the planner that there are no rows, so it drops the joins with them.
        return spark.createDataFrame([], SCENE_STATE_SCHEMA).where("false").select(*STATE_COLUMNS)
    rows = spark.read.schema(SCENE_STATE_SCHEMA).parquet(folder)
    if before is not None:
        whole = (before - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES
        rows = rows.where(F.col("batch_id").between(whole, before - 1))
    newest = rows.groupBy("scene").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["scene", "batch_id"], "left_semi").select(*STATE_COLUMNS)


def new_poses(poses: DataFrame, state: DataFrame) -> DataFrame:
    """Poses after the last seq of their scene; the others are redeliveries."""
    last = state.select("scene", "last_seq").distinct()
    placed = poses.select(*POSE_COLUMNS).where("scene is not null and seq is not null and key is not null")
    return placed.join(last, "scene", "left").where("last_seq is null or seq > last_seq").drop("last_seq")


def touched(state: DataFrame, fresh: DataFrame) -> DataFrame:
    """The state of the scenes that new poses came for."""
    return state.join(fresh.select("scene").distinct(), "scene", "left_semi")


def with_memory(fresh: DataFrame, held: DataFrame) -> DataFrame:
    """New poses and those remembered of their scenes (``touched``), whose column ``memory`` is not null."""
    memory = F.struct("stopped", "band").alias("memory")
    missing = [F.lit(None).cast("float").alias(c) for c in POSE_COLUMNS if c not in STATE_COLUMNS]
    held = held.select(*[c for c in POSE_COLUMNS if c in STATE_COLUMNS], *missing, memory)
    return fresh.withColumn("memory", F.lit(None).cast(held.schema["memory"].dataType)).unionByName(held)


def signals_after(rows: DataFrame, stop: float, warn: float, block_span: int) -> DataFrame:
    """Measured new and remembered poses (``with_memory``) with their ``signal`` and ``band``."""
    return measure(rows, block_span, extra=["memory"]).withColumns(
        {
            "signal": F.coalesce("memory.stopped", movement_signal("distance", stop)),
            "band": F.coalesce("memory.band", proximity_band("distance", stop, warn)),
        }
    )


def decide_after(
    fresh: DataFrame,
    state: DataFrame,
    stop: float = STOP_THRESHOLD,
    warn: float = WARN_THRESHOLD,
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """Decisions for new poses, following on from the state.

    The result also holds the remembered poses of the touched scenes; their
    column ``memory`` is not null.
    """
    return decide_signals(signals_after(with_memory(fresh, touched(state, fresh)), stop, warn, block_span))


def turns_after(
    rows: DataFrame,
    stop: float = STOP_THRESHOLD,
    warn: float = WARN_THRESHOLD,
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """The turning points among new and remembered poses (``with_memory``), for ``decide_kept``.

    The poses of a ``run`` are all new or all remembered, and all of them have a peer
    or none has.
    """
    signals = signals_after(rows, stop, warn, block_span)
    signals = signals.select("scene", BLOCK, "seq", "key", "ts", "distance", "peer_key", "memory", "signal", "band")
    return signal_turns(signals, marks={"peer": F.col("peer_key").isNull(), "memory": F.col("memory").isNull()})


def next_state(decided: DataFrame, poses: DataFrame | None = None) -> DataFrame:
    """What is to be remembered of the decided scenes; ``poses`` are all new and
    remembered ones, if ``decided`` has the turning points only."""
    robots = (decided if poses is None else poses).groupBy("scene", "key").agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in ("ts", "x", "y")]
    )
    scene = Window.partitionBy("scene")
    ranked = robots.withColumns({"_rank": F.row_number().over(scene.orderBy("key")), "last_seq": F.max("seq").over(scene)})
    last = decided.groupBy("scene").agg(F.max_by("stopped", "seq").alias("stopped"), F.max_by("band", "seq").alias("band"))
    return ranked.where("_rank <= 2").join(last, "scene").select(*STATE_COLUMNS)


def remember(decided: DataFrame, state: DataFrame, folder: str, batch_id: int, poses: DataFrame | None = None) -> None:
    """Write the state after a batch; a repeated batch replaces its own."""
    changed = next_state(decided, poses)
    if batch_id % SNAPSHOT_BATCHES == 0:
        changed = changed.unionByName(state.join(decided.select("scene").distinct(), "scene", "left_anti"))
    changed.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
