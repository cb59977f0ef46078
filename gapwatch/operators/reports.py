"""Reports over measured and decided poses.

All of them are grouped aggregates whose partial aggregation runs before
the shuffle, so a giant scene costs no more than many small ones.  Ordered
steps (previous pose, episodes) use the block carry of ``blocks``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.config import DEFAULT_BLOCK_SPAN, STOP_THRESHOLD
from gapwatch.functions.geometry import movement_signal, planar_distance
from gapwatch.functions.time import seconds_between, utc_day
from gapwatch.operators.blocks import (
    BLOCK,
    before,
    block_of,
    drop_copies,
    earlier_blocks,
    in_block,
    running_total,
    with_blocks,
    with_previous,
)
from gapwatch.schemas import POSE_COLUMNS
from gapwatch.session import stored


def _has_peer():
    return F.col("peer_key").isNotNull()


def _finite_distance():
    return _has_peer() & ~F.isnan("distance")


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def scene_summary(decided: DataFrame) -> DataFrame:
    """Per scene: poses, robots, poses without peer, stops, circles, colours
    emitted, poses in the red band, closest measured approach, time span."""
    return decided.groupBy("scene").agg(
        F.count(F.lit(1)).alias("poses"),
        F.countDistinct("key").alias("robots"),
        _count_if(~_has_peer()).alias("no_peer"),
        _count_if(F.col("command") == "stop").alias("stops"),
        _count_if(F.col("command") == "circle").alias("circles"),
        _count_if(F.col("color").isNotNull()).alias("colors"),
        _count_if(F.col("band") == "red").alias("red_poses"),
        F.min(F.when(_finite_distance(), F.col("distance"))).alias("min_distance"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def robot_counts(decided: DataFrame) -> DataFrame:
    """Per (scene, key): poses and the stops, circles and colours they triggered."""
    return decided.groupBy("scene", "key").agg(
        F.count(F.lit(1)).alias("poses"),
        _count_if(F.col("command") == "stop").alias("stops"),
        _count_if(F.col("command") == "circle").alias("circles"),
        _count_if(F.col("color").isNotNull()).alias("colors"),
    )


def band_occupancy(banded: DataFrame) -> DataFrame:
    """Per (scene, band): poses and their share of the scene's poses."""
    counts = banded.groupBy("scene", "band").agg(F.count(F.lit(1)).alias("poses"))
    total = F.sum("poses").over(Window.partitionBy("scene"))
    return counts.withColumn("share", F.col("poses").cast("double") / total)


def pair_min_distance(measured: DataFrame, stop: float = STOP_THRESHOLD) -> DataFrame:
    """Per unordered pair of robots measured against each other: number of
    measurements, how many were closer than ``stop``, and the closest one."""
    return (
        measured.where(_has_peer())
        .select(
            "scene",
            F.least("key", "peer_key").alias("key_a"),
            F.greatest("key", "peer_key").alias("key_b"),
            "distance",
        )
        .groupBy("scene", "key_a", "key_b")
        .agg(
            F.count(F.lit(1)).alias("measurements"),
            _count_if(~F.isnan("distance") & (F.col("distance") < stop)).alias("close"),
            F.min(F.when(~F.isnan("distance"), F.col("distance"))).alias("min_distance"),
        )
    )


def distance_histogram(measured: DataFrame, width: float = 0.5) -> DataFrame:
    """Fleet-wide count of measured distances per bin [bin, bin + width)."""
    d = F.col("distance").cast("double")
    return (
        measured.where(_finite_distance())
        .select((F.floor(d / F.lit(width)).cast("double") * F.lit(width)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("poses"))
    )


def distance_quantiles(measured: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per scene: n measured distances and approximate p50, p90, p99.

    ``percentile_approx`` keeps a mergeable sketch per scene; its rank error
    is at most n / accuracy.
    """
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return (
        measured.where(_finite_distance())
        .groupBy("scene")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "scene",
            "n",
            F.col("_q")[0].cast("float").alias("p50"),
            F.col("_q")[1].cast("float").alias("p90"),
            F.col("_q")[2].cast("float").alias("p99"),
        )
    )


def active_robots(poses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (scene, key) robots with a pose per UTC day (HyperLogLog++)."""
    return poses.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct(F.xxhash64("scene", "key"), rsd).alias("robots")
    )


def peer_staleness(measured: DataFrame) -> DataFrame:
    """Per pose with a peer: arrivals and seconds between it and the peer pose used."""
    return measured.where(_has_peer()).select(
        "scene",
        "seq",
        "key",
        "peer_key",
        (F.col("seq") - F.col("peer_seq")).alias("seq_gap"),
        seconds_between("ts", "peer_ts").alias("age_seconds"),
    )


def travel_distance(poses: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Per (scene, key): poses, path length over consecutive poses in seq
    order (steps touching NaN skipped), first and last seq."""
    keys = ["scene", "key"]
    rows = drop_copies(with_blocks(poses.select(*POSE_COLUMNS), keys, block_span), keys)
    rows = with_previous(rows, keys, {"_prev": F.struct(F.col("x").alias("x"), F.col("y").alias("y"))})
    dx = F.col("x").cast("double") - F.col("_prev.x").cast("double")
    dy = F.col("y").cast("double") - F.col("_prev.y").cast("double")
    step = F.when(F.col("_prev").isNotNull() & ~F.isnan(dx) & ~F.isnan(dy), F.sqrt(dx * dx + dy * dy)).otherwise(
        F.lit(0.0)
    )
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("poses"),
        F.sum(step).alias("path_length"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def late_poses(poses: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Poses stamped earlier than the scene's previous pose in arrival order."""
    keys = ["scene"]
    rows = drop_copies(with_blocks(poses.select(*POSE_COLUMNS), keys, block_span), keys)
    rows = with_previous(rows, keys, {"prev_ts": F.col("ts")})
    return rows.where(F.col("ts") < F.col("prev_ts")).select(
        "scene", "seq", "key", "ts", "prev_ts", seconds_between("prev_ts", "ts").alias("late_seconds")
    )


def scene_state(poses: DataFrame, decided: DataFrame) -> DataFrame:
    """End state of every scene: last seq, robots, the two smallest keys,
    stopped flag and band after the last pose.

    ``decided`` needs the turning points only: nothing changes after the last one.
    """
    last = decided.groupBy("scene").agg(F.max_by("stopped", "seq").alias("stopped"), F.max_by("band", "seq").alias("band"))
    placed = poses.where("scene is not null and seq is not null and key is not null")
    keys = placed.groupBy("scene", "key").agg(F.max("seq").alias("seq"))
    robots = (
        keys.withColumn("_r", F.row_number().over(Window.partitionBy("scene").orderBy("key")))
        .groupBy("scene")
        .agg(
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("robots"),
            F.min("key").alias("first_key"),
            F.max(F.when(F.col("_r") == 2, F.col("key"))).alias("second_key"),
        )
    )
    return last.join(robots, "scene").select(
        "scene", "last_seq", "robots", "first_key", "second_key", "stopped", "band"
    )


def _episodes(decided: DataFrame, keys, starts: Column, ends: Column, inside: Column) -> DataFrame:
    """Episodes of a scene: each pose where ``starts`` holds opens one, the
    first later pose where ``ends`` holds closes it.  Every pose belongs to
    the last episode opened at or before it (a carried value, so episodes
    may span blocks); per episode the opening and closing poses and the
    number of poses where ``inside`` holds.  ``decided`` holds turning points,
    each of which stands for ``run`` poses."""
    keys = list(keys)
    stamp = F.struct(F.col("seq").alias("seq"), F.col("key").alias("key"), F.col("ts").alias("ts"))
    rows = with_previous(decided, keys, {"_opened": F.when(starts, stamp)})
    episode = F.when(starts, stamp).otherwise(F.col("_opened"))
    return (
        rows.withColumn("_ep", episode)
        .where(F.col("_ep").isNotNull())
        .groupBy(*keys, F.col("_ep.seq").alias("_start_seq"))
        .agg(
            F.first("_ep").alias("_start"),
            F.min(F.when(ends, F.struct(stamp.alias("at"), F.col("color").alias("color")))).alias("_end"),
            F.sum(F.when(inside, F.col("run")).otherwise(0)).cast("long").alias("poses"),
        )
    )


def stop_episodes(decided: DataFrame, keys=("scene",)) -> DataFrame:
    """One row per stop with the circle that ended it (null while open),
    the number of poses the scene stayed stopped, and the seconds between
    the two by pose time."""
    keys = list(keys)
    grouped = _episodes(
        decided, keys, F.col("command") == "stop", F.col("command") == "circle", F.coalesce(F.col("stopped"), F.lit(False))
    )
    return grouped.select(
        *keys,
        F.col("_start.seq").alias("stop_seq"),
        F.col("_start.key").alias("stop_key"),
        F.col("_start.ts").alias("stop_ts"),
        F.col("_end.at.seq").alias("resume_seq"),
        F.col("_end.at.key").alias("resume_key"),
        F.col("_end.at.ts").alias("resume_ts"),
        "poses",
        seconds_between("_end.at.ts", "_start.ts").alias("seconds"),
    )


def red_band_episodes(decided: DataFrame, keys=("scene",)) -> DataFrame:
    """Near misses: one row per entry of a scene into the red band, with the
    colour change that cleared it (null while still red), the poses spent
    in red and the seconds between entry and clearance by pose time."""
    keys = list(keys)
    grouped = _episodes(
        decided,
        keys,
        F.col("color") == "red",
        F.col("color").isNotNull() & (F.col("color") != "red"),
        F.col("band") == "red",
    )
    return grouped.select(
        *keys,
        F.col("_start.seq").alias("red_seq"),
        F.col("_start.key").alias("red_key"),
        F.col("_start.ts").alias("red_ts"),
        F.col("_end.at.seq").alias("clear_seq"),
        F.col("_end.at.key").alias("clear_key"),
        F.col("_end.at.ts").alias("clear_ts"),
        F.col("_end.color").alias("clear_color"),
        "poses",
        seconds_between("_end.at.ts", "_start.ts").alias("seconds"),
    )


def block_profile(poses: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Per scene: distinct poses, seq range, blocks at ``block_span`` and the
    poses of the largest block, to size the span of the ordered scans."""
    per_block = (
        poses.select("scene", "seq")
        .where(F.col("scene").isNotNull() & F.col("seq").isNotNull())
        .distinct()
        .groupBy("scene", block_of("seq", block_span).alias("block"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    )
    return per_block.groupBy("scene").agg(
        F.sum("n").cast("long").alias("poses"),
        F.min("lo").alias("min_seq"),
        F.max("hi").alias("max_seq"),
        F.count(F.lit(1)).alias("blocks"),
        F.max("n").alias("largest_block"),
    )


def threshold_sweep(measured: DataFrame, thresholds) -> DataFrame:
    """Stops and circles per scene under each stop threshold ``t``.

    One window pass holds a signal per threshold.  Each block counts the changes
    inside it; whether its first signal is one depends on the blocks before.
    """
    signals = {i: movement_signal("distance", float(t)) for i, t in enumerate(thresholds)}
    prev = before(["scene"])
    rows = measured.select("scene", BLOCK, "seq", *[s.alias(f"s{i}") for i, s in signals.items()])
    rows = rows.select("*", *[F.last(f"s{i}", ignorenulls=True).over(prev).alias(f"p{i}") for i in signals])
    counts = []
    for i in signals:
        now, was = F.col(f"s{i}"), F.col(f"p{i}")
        at = F.when(now.isNotNull(), F.col("seq"))
        counts += [
            _count_if(now & ~was).alias(f"stops{i}"),
            _count_if(~now & was).alias(f"circles{i}"),
            F.min_by(now, at).alias(f"first{i}"),
            F.max_by(now, at).alias(f"last{i}"),
        ]
    blocks = rows.groupBy("scene", BLOCK).agg(*counts)
    each = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("t"),
                *[F.col(f"{c}{i}").alias(c) for c in ("stops", "circles", "first", "last")],
                F.coalesce(F.last(f"last{i}", ignorenulls=True).over(earlier_blocks(["scene"])), F.lit(False)).alias("was"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    swept = blocks.select("scene", each.alias("each")).select("scene", F.inline("each"))
    return swept.groupBy("t", "scene").agg(
        (F.sum("stops") + _count_if(F.col("first") & ~F.col("was"))).alias("stops"),
        (F.sum("circles") + _count_if(~F.col("first") & F.col("was"))).alias("circles"),
    )


#: Robots that one row of ``robot_distances`` is compared with.
SEATS = 8


def earlier_robots(poses: DataFrame, least: int, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Per block of a scene, ``_robots``: all robots of the scene in order of their
    keys, each with its latest pose ``at`` before the block (null if none).

    Scenes of fewer than ``least`` robots are left out.
    """
    placed = poses.where("scene is not null and seq is not null and key is not null")
    last = placed.groupBy("scene", block_of("seq", block_span).alias(BLOCK), "key").agg(
        F.max_by("x", "seq").alias("x"), F.max_by("y", "seq").alias("y")
    )
    scenes = last.groupBy("scene").agg(F.collect_set("key").alias("key"), F.collect_set(BLOCK).alias(BLOCK))
    each = scenes.where(F.size("key") >= least).withColumn("key", F.explode("key")).withColumn(BLOCK, F.explode(BLOCK))
    each = each.join(last.select("scene", BLOCK, "key", F.struct("x", "y").alias("at")), ["scene", BLOCK, "key"], "left")
    before_block = F.last("at", ignorenulls=True).over(earlier_blocks(["scene", "key"]))
    each = each.select("scene", BLOCK, F.struct("key", before_block.alias("at")).alias("robot"))
    return each.groupBy("scene", BLOCK).agg(F.sort_array(F.collect_list("robot")).alias("_robots"))


def robot_distances(rows: DataFrame, robots: DataFrame) -> DataFrame:
    """Every pose with each other robot of its scene that has an earlier pose.

    They are in ``_others``, each with its key ``robot`` and ``d``, the distance to its
    latest pose.  A pose has a row for every ``SEATS`` robots of its scene.  ``robots``
    are the ``earlier_robots`` of the same blocks; poses of other scenes are left out.
    Poses stay in the tasks of their blocks, so a scene of any size is spread over many.
    """
    block = ["scene", BLOCK]
    seat = F.array_position("_robots.key", F.col("key")) - 1
    parts = F.sequence(F.lit(0), F.floor((F.size("_robots") - 1) / SEATS).cast("int"))
    seated = rows.join(robots, block).select(*rows.columns, seat.alias("_seat"), F.explode(parts).alias("_part"))
    prev = Window.partitionBy(*block, "_part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct("x", "y")
    latest = [F.last(F.when(F.col("_seat") == F.col("_part") * SEATS + i, place), ignorenulls=True).over(prev) for i in range(SEATS)]
    seated = seated.select("*", F.array(*latest).alias("_latest")).join(robots, block)
    here = F.slice("_robots", F.col("_part") * SEATS + 1, F.lit(SEATS))
    others = F.transform(here, lambda r, i: F.struct(r["key"].alias("robot"), F.coalesce(F.get("_latest", i), r["at"]).alias("at")))
    others = F.filter(others, lambda o: (o["robot"] != F.col("key")) & o["at"].isNotNull())
    others = F.transform(
        others, lambda o: F.struct(planar_distance("x", "y", o["at"]["x"], o["at"]["y"]).alias("d"), o["robot"].alias("robot"))
    )
    return seated.select(*rows.columns, others.alias("_others"))


def fleet_commands(poses: DataFrame, stop: float = STOP_THRESHOLD, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Commands for each robot on its own, judged by all other robots of its scene.

    A pose stops its robot if some other robot is closer than ``stop``, and lets a
    stopped one circle if all are farther away; exactly ``stop`` and NaN are neither.
    ``nearest_key`` and ``distance`` name the nearest other robot, the smaller key
    on ties.
    """
    named = poses.select("scene", "seq", "key", "x", "y").where(F.col("key").isNotNull())
    rows = drop_copies(with_blocks(named, ["scene"], block_span), ["scene"])
    compared = robot_distances(rows, earlier_robots(named, 2, block_span)).select(
        "scene", BLOCK, "seq", "key",
        F.exists("_others", lambda o: ~F.isnan(o["d"]) & (o["d"] < stop)).alias("_near"),
        F.exists("_others", lambda o: ~F.isnan(o["d"]) & (o["d"] > stop)).alias("_far"),
        F.exists("_others", lambda o: F.isnan(o["d"]) | (o["d"] <= stop)).alias("_not_far"),
        F.array_min(F.filter("_others", lambda o: ~F.isnan(o["d"]))).alias("_nearest"),
    )
    judged = compared.groupBy("scene", BLOCK, "seq").agg(
        F.first("key").alias("key"), *[F.bool_or(c).alias(c) for c in ("_near", "_far", "_not_far")], F.min("_nearest").alias("_nearest")
    )
    all_far = F.col("_far") & ~F.coalesce("_not_far", F.lit(False))
    judged = judged.withColumn("_signal", F.when(F.col("_near"), True).when(all_far, False))
    judged = judged.where("_signal is not null and key is not null")
    # Only a robot's first signal in a block, and those unlike the one before, can be commands.
    # They are shuffled by keys in another order, so that both readers below share that shuffle.
    robot = ["scene", "key"]
    kept = judged.select("scene", BLOCK, "seq", "key", "_signal", "_nearest", F.lag("_signal").over(in_block(robot)).alias("_was"))
    kept = kept.where("_was is null or _was <> _signal").drop("_was").repartition(BLOCK, "scene")
    told = with_previous(kept, robot, {"_before": F.struct(*kept.columns)})
    turned = F.col("_signal") != F.coalesce("_before._signal", F.lit(False))
    return told.where(turned).select(
        "scene", "seq", "key", F.when(F.col("_signal"), "stop").otherwise("circle").alias("command"),
        F.col("_nearest.robot").alias("nearest_key"), F.col("_nearest.d").alias("distance"),
    )


def missed_near_misses(measured: DataFrame, robots: DataFrame, stop: float = STOP_THRESHOLD) -> DataFrame:
    """Poses closer than ``stop`` to some robot of their scene, but not to the
    peer they were measured against.

    ``robots`` are the ``earlier_robots`` of the same blocks; only scenes of three
    robots or more can have such poses.
    """
    pose = ["scene", BLOCK, "seq", "key", "peer_key", "distance"]
    overlooked = F.isnan("distance") | (F.col("distance") >= stop)
    compared = robot_distances(measured.select(*pose, "x", "y"), robots).where(overlooked)
    near = compared.select(*pose, F.filter("_others", lambda o: ~F.isnan(o["d"]) & (o["d"] < stop)).alias("_near"))
    near = near.select(*pose, F.array_min("_near").alias("_nearest"), F.size("_near").alias("_n")).where("_n > 0")
    return near.groupBy("scene", BLOCK, "seq").agg(
        F.first("key").alias("key"),
        F.first("peer_key").alias("peer_key"),
        F.first("distance").alias("distance"),
        F.min("_nearest").alias("_nearest"),
        F.sum("_n").alias("near_robots"),
    ).select(
        "scene", "seq", "key", "peer_key", "distance",
        F.col("_nearest.robot").alias("nearest_key"), F.col("_nearest.d").alias("nearest_distance"), "near_robots",
    )


def robot_spans(decided: DataFrame) -> DataFrame:
    """What happened to each robot from one circle sent to it up to the next.

    ``stopped`` is its first stop in that time and ``circled`` the circle that ends
    it (null if there is none).  ``poses`` counts the robot's own from that stop on,
    and ``moved`` is the length of the path between them, without steps that are
    not finite.
    """
    robot = ["scene", "key"]
    stamp = F.struct("seq", "ts", BLOCK)
    stop, circle = F.col("command") == "stop", F.col("command") == "circle"
    rows = decided.select("scene", BLOCK, "seq", "key", "ts", "x", "y", "command")
    # Summaries of blocks and the poses themselves are read from this one shuffle, so that
    # poses are decided once.  For that both need the same columns: circles carry their ts.
    rows = rows.repartition(*robot, BLOCK)
    place = F.struct(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    rows = with_previous(rows, robot, {"_told": F.col("command"), "_from": place, "_circled": F.when(circle, stamp)})
    halted = F.coalesce(F.col("_told") == "stop", F.lit(False))
    step = F.sqrt(F.pow(F.col("x") - F.col("_from.x"), 2) + F.pow(F.col("y") - F.col("_from.y"), 2))
    finite = halted & ~F.isnan(step) & (step < float("inf"))
    spans = rows.where(halted | F.col("command").isNotNull()).groupBy(*robot, "_circled").agg(
        F.min(F.when(stop, stamp)).alias("stopped"),
        F.min(F.when(circle, stamp)).alias("circled"),
        _count_if(halted | stop).alias("poses"),
        F.coalesce(F.sum(F.when(finite, step)), F.lit(0.0)).alias("moved"),
    )
    return spans.drop("_circled")


def stop_compliance(decided: DataFrame) -> DataFrame:
    """One row per halt of a robot: from a stop sent to it to the next circle
    sent to it (null while open).

    ``missed_circles`` are those that went to other robots meanwhile, ``poses``
    the robot's own from the stop to its release, and ``moved`` the length of
    the path between them, without steps that are not finite.
    """
    # Far fewer rows than poses; they are read for the halts, the circles and their totals.
    spans = stored(robot_spans(decided), "robot-spans")
    stops = spans.where("stopped is not null").select("scene", "stopped.*", F.lit(0).alias("circle"))
    releases = spans.where("circled is not null").select("scene", "circled.*", F.lit(1).alias("circle"))
    counted = running_total(stops.unionByName(releases), ["scene"], {"_circles": F.col("circle")})
    at_stop = counted.select("scene", F.col("seq").alias("stop_seq"), F.col("_circles").alias("_before"))
    at_release = counted.select("scene", F.col("seq").alias("release_seq"), F.col("_circles").alias("_until"))
    circles = spans.groupBy("scene").agg(F.count("circled").alias("_all"))
    halts = spans.where("stopped is not null").select(
        "scene",
        "key",
        F.col("stopped.seq").alias("stop_seq"),
        F.col("stopped.ts").alias("stop_ts"),
        F.col("circled.seq").alias("release_seq"),
        F.col("circled.ts").alias("release_ts"),
        "poses",
        "moved",
    )
    halts = halts.join(at_stop, ["scene", "stop_seq"]).join(at_release, ["scene", "release_seq"], "left").join(circles, "scene")
    # The circle that ends a halt is the robot's own.
    missed = F.coalesce(F.col("_until") - 1, F.col("_all")) - F.col("_before")
    return halts.select(
        "scene", "key", "stop_seq", "stop_ts", "release_seq", "release_ts", missed.alias("missed_circles"), "poses", "moved"
    )
