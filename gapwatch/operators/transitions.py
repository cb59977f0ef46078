"""Stop, resume and colour decisions over measured poses.

Per scene the monitor keeps one stopped flag (starting false) and the last
band sent.  A pose below the stop threshold stops a running scene; a pose
above it resumes a stopped one; exactly the threshold and NaN hold the flag.
So the flag before a pose is the last non-null signal before it, and a
command is emitted where a pose's signal differs from that flag.  A colour
is emitted at a scene's first pose and wherever the band changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.config import STOP_THRESHOLD, WARN_THRESHOLD
from gapwatch.functions.geometry import movement_signal, proximity_band
from gapwatch.operators.blocks import BLOCK, before, in_block, with_previous


def decide(
    measured: DataFrame,
    stop: float | Column = STOP_THRESHOLD,
    warn: float | Column = WARN_THRESHOLD,
    keys=("scene",),
) -> DataFrame:
    """Add the monitor's decisions to measured poses.

    New columns: ``signal`` (True below stop, False above, null to hold),
    ``was_stopped`` and ``stopped`` (flag before and after the pose),
    ``command`` ('stop', 'circle' or null), ``band``, ``prev_band`` and
    ``color`` (the band when it is emitted, else null).  ``keys`` names the
    independent state groups; extra keys such as a threshold column let one
    pass run several monitors side by side.
    """
    df = measured.withColumns(
        {"signal": movement_signal("distance", stop), "band": proximity_band("distance", stop, warn)}
    )
    return decide_signals(df, keys)


def decide_signals(df: DataFrame, keys=("scene",)) -> DataFrame:
    """Decisions for poses that have their ``signal`` and ``band`` already."""
    return _decisions(with_previous(df, keys, {"was_stopped": F.col("signal"), "prev_band": F.col("band")}))


def _decisions(df: DataFrame) -> DataFrame:
    """Flags, commands and colours from each row's signal and band and those before it."""
    signal = F.col("signal")
    was = F.coalesce(F.col("was_stopped"), F.lit(False))
    # All four columns read the input row, so one projection builds them.
    return df.withColumns(
        {
            "was_stopped": was,
            "stopped": F.coalesce(signal, was),
            "command": F.when(signal.isNotNull() & (signal != was), F.when(signal, "stop").otherwise("circle")),
            "color": F.when(F.col("prev_band").isNull() | (F.col("band") != F.col("prev_band")), F.col("band")),
        }
    )


def turning_points(measured: DataFrame, stop: float, warn: float, keys=("scene",), extra=()) -> DataFrame:
    """The poses that can change the monitor's state: the first of each block,
    and those whose signal or band differs from the one before them there.

    ``run`` counts the poses from each of them up to the next in its block, so
    together they stand for all poses.  ``extra`` names more columns to keep.
    """
    df = measured.select(
        *keys, BLOCK, "seq", "key", "ts", "distance", *extra,
        movement_signal("distance", stop).alias("signal"), proximity_band("distance", stop, warn).alias("band"),
    )
    return signal_turns(df, keys)


def signal_turns(df: DataFrame, keys=("scene",), marks: dict[str, Column] | None = None) -> DataFrame:
    """The turning points of poses that have their ``signal`` and ``band`` already.

    Each of ``marks``, conditions that are never null, makes one too where it changes,
    so that it holds for a whole run or for none of it.
    """
    marks = marks or {}
    prev, ordered = before(keys), in_block(keys)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = df.select(
        "*",
        F.last("signal", ignorenulls=True).over(prev).alias("_signal"),
        F.last("band").over(prev).alias("_band"),
        *[F.last(mark).over(prev).alias(f"_mark_{name}") for name, mark in marks.items()],
        F.row_number().over(ordered).alias("_n"),
        F.count(F.lit(1)).over(whole).alias("_size"),
    )
    signal = F.col("signal")
    turned = signal.isNotNull() & (F.col("_signal").isNull() | (signal != F.col("_signal")))
    for name, mark in marks.items():
        turned = turned | (mark != F.col(f"_mark_{name}"))
    kept = df.where(turned | F.col("_band").isNull() | (F.col("band") != F.col("_band")))
    following = F.coalesce(F.lead("_n").over(ordered), F.col("_size") + 1)
    return kept.withColumn("run", following - F.col("_n")).drop("_signal", "_band", "_n", "_size", *[f"_mark_{name}" for name in marks])


def decide_turns(
    measured: DataFrame, stop: float = STOP_THRESHOLD, warn: float = WARN_THRESHOLD, keys=("scene",), extra=()
) -> DataFrame:
    """Like ``decide``, but only for the ``turning_points``, which hold every
    command and colour change.

    The windows over all poses run once.  Their few turning points are shuffled
    again, and what needs them twice reads that shuffle.
    """
    return decide_kept(turning_points(measured, stop, warn, keys, extra), keys)


def decide_kept(kept: DataFrame, keys=("scene",)) -> DataFrame:
    """Decisions for turning points."""
    # The order of the keys differs from the shuffle of the poses; a shuffle by
    # equal keys would be left out, and the windows be run for each reader.
    kept = kept.repartition(BLOCK, *keys)
    # Whole rows are carried, so that all readers need the same columns of it.
    row = F.struct(*kept.columns)
    df = with_previous(kept, keys, {"_signalled": F.when(F.col("signal").isNotNull(), row), "_before": row})
    df = df.withColumns({"was_stopped": F.col("_signalled.signal"), "prev_band": F.col("_before.band")})
    return _decisions(df.drop("_signalled", "_before"))


def emissions(decided: DataFrame, extra=()) -> DataFrame:
    """One row per emission: kind 'movement' (stop/circle) or 'color'
    (red/yellow/green), with the triggering pose's scene, seq, key and
    distance.  A pose may emit both kinds; it is read once and exploded."""
    items = F.array(
        F.struct(F.lit("movement").alias("kind"), F.col("command").alias("value")),
        F.struct(F.lit("color").alias("kind"), F.col("color").alias("value")),
    )
    return decided.where(F.col("command").isNotNull() | F.col("color").isNotNull()).select(
        "scene", "seq", "key", "distance", *extra, F.inline(F.filter(items, lambda e: e["value"].isNotNull()))
    )
