"""The command line runs a named job and writes its result."""

import os

from gapwatch.__main__ import JOBS, main
from gapwatch.plans import pose_jobs


def test_cli_writes_job_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "commands")
    assert main(["movement_commands", sf_small, out], spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["scene", "seq", "key", "distance", "command"]
    assert written.count() == pose_jobs.movement_commands(spark, sf_small).count()


def test_every_job_is_callable():
    assert all(callable(fn) for fn in JOBS.values()) and len(JOBS) >= 50
