"""Run one job from the command line and write its result as parquet.

    spark-submit --py-files gapwatch.zip -m gapwatch movement_commands /data/tables /data/out/commands

The session comes from ``spark-submit`` (or a local one when run with plain
Python); writing jobs also put their own outputs under spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gapwatch.plans import broker_jobs, monitor_jobs, pose_jobs, stream_jobs

JOBS = {
    # pose log: lookups, decisions and reports
    "distinct_poses": pose_jobs.distinct_poses,
    "latest_poses": pose_jobs.latest_poses,
    "peer_keys": pose_jobs.peer_keys,
    "peer_poses": pose_jobs.peer_poses,
    "peer_distances": pose_jobs.peer_distances,
    "unpaired_poses": pose_jobs.unpaired_poses,
    "pose_bands": pose_jobs.pose_bands,
    "stamped_distances": pose_jobs.stamped_distances,
    "movement_commands": pose_jobs.movement_commands,
    "stop_triggers": pose_jobs.stop_triggers,
    "resume_triggers": pose_jobs.resume_triggers,
    "color_changes": pose_jobs.color_changes,
    "movement_payloads": pose_jobs.movement_payloads,
    "monitor_emissions": pose_jobs.monitor_emissions,
    "tuned_monitor": pose_jobs.tuned_monitor,
    "arrival_order_monitor": pose_jobs.arrival_order_monitor,
    "episodes": pose_jobs.episodes,
    "red_band_episodes": pose_jobs.red_band_episodes,
    "safety_summary": pose_jobs.safety_summary,
    "robot_command_counts": pose_jobs.robot_command_counts,
    "band_occupancy": pose_jobs.band_occupancy,
    "pair_min_distance": pose_jobs.pair_min_distance,
    "distance_histogram": pose_jobs.distance_histogram,
    "distance_quantiles": pose_jobs.distance_quantiles,
    "active_robots": pose_jobs.active_robots,
    "peer_staleness": pose_jobs.peer_staleness,
    "travel_distance": pose_jobs.travel_distance,
    "late_poses": pose_jobs.late_poses,
    "scene_states": pose_jobs.scene_states,
    "threshold_sweep": pose_jobs.threshold_sweep,
    "block_profile": pose_jobs.block_profile,
    # monitor runs that write their sinks
    "proximity_monitor": monitor_jobs.proximity_monitor,
    "movement_sink": monitor_jobs.movement_sink,
    "color_sink": monitor_jobs.color_sink,
    "broker_monitor": monitor_jobs.broker_monitor,
    "json_monitor": monitor_jobs.json_monitor,
    "export_envelopes": monitor_jobs.export_envelopes,
    "backfill_day": monitor_jobs.backfill_day,
    "latest_pose_snapshot": monitor_jobs.latest_pose_snapshot,
    "stream_taps": monitor_jobs.stream_taps,
    # broker records
    "accepted_poses": broker_jobs.accepted_poses,
    "rejected_records": broker_jobs.rejected_records,
    "ingest_envelopes": broker_jobs.ingest_envelopes,
    "command_kinds": broker_jobs.command_kinds,
    "command_daily_counts": broker_jobs.command_daily_counts,
    "redelivery_report": broker_jobs.redelivery_report,
    "ingest_quality": broker_jobs.ingest_quality,
    "schema_usage": broker_jobs.schema_usage,
    # streams, run until the available input is consumed
    "monitor_stream": stream_jobs.monitor_stream,
    "distance_stream": stream_jobs.distance_stream,
    "latest_pose_stream": stream_jobs.latest_pose_stream,
    "pose_rate_windows": stream_jobs.pose_rate_windows,
    "pose_ingest_stream": stream_jobs.pose_ingest_stream,
    "envelope_ingest_stream": stream_jobs.envelope_ingest_stream,
    "command_archive": stream_jobs.command_archive,
    "broker_monitor_stream": stream_jobs.broker_monitor_stream,
}


def main(argv=None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gapwatch", description="Run one gapwatch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("out", help="where the job's result is written as parquet")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the result")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"gapwatch-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
