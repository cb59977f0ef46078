"""Poses from frames of many schema versions.

Each frame is decoded by the registered schema it was written with.  A new
version of the pose needs an entry in the registry and no new code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.config import POSE_SUBJECT
from gapwatch.functions.avro import read_floats, readable
from gapwatch.operators.ingest import schema_id
from gapwatch.schemas import POSE_FIELDS

DECODED_SCHEMA = "scene long, seq long, ts timestamp, key string, reason string, " + ", ".join(f"{f} float" for f in POSE_FIELDS)


def decode_frames(frames: DataFrame, registry: DataFrame, subject: str = POSE_SUBJECT) -> DataFrame:
    """One row per frame (scene, seq, ts, key, value): its pose, or the reason why
    it is none.

    The reason is the first that holds: null_key, null_value, bad_length (under
    five bytes), bad_magic, unknown_schema (not registered for ``subject``),
    incompatible_schema (a pose field is missing or no float, int or long) or
    bad_body (bytes missing or left over).
    """
    # A subject has a few versions, so their texts can travel with the tasks.
    versions = registry.where(F.col("subject") == subject).select(F.col("schema_id").cast("long"), "schema").distinct()
    layouts = {r.schema_id: r.schema if readable(r.schema, POSE_FIELDS) else None for r in versions.collect()}
    version = schema_id("value")
    known = F.lit(False) if not layouts else version.isin(*layouts)
    fitting = [i for i, schema in layouts.items() if schema]
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("value").isNull(), "null_value")
        .when(F.length("value") < 5, "bad_length")
        .when(F.substring("value", 1, 1) != F.lit(bytearray(b"\x00")), "bad_magic")
        .when(~known, "unknown_schema")
        .when(~version.isin(*fitting) if fitting else F.lit(True), "incompatible_schema")
    )
    checked = frames.select("scene", "seq", "ts", "key", reason.alias("reason"), version.alias("version"), "value")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = np.array(batch.column("reason").to_pylist(), object)
            versions = batch.column("version").fill_null(-1).to_numpy(zero_copy_only=False)
            values = {f: np.zeros(batch.num_rows, np.float32) for f in POSE_FIELDS}
            fine = np.equal(reasons, None)
            for number in np.unique(versions[fine]).tolist():
                rows = np.flatnonzero(fine & (versions == number))
                bodies = batch.column("value").take(pa.array(rows)).cast(pa.binary())
                found, whole = read_floats(bodies, layouts[number], POSE_FIELDS, skip=5)
                reasons[rows[~whole]] = "bad_body"
                for name, column in found.items():
                    values[name][rows] = column
            rejected = np.not_equal(reasons, None)
            floats = [pa.array(values[f], pa.float32(), mask=rejected) for f in POSE_FIELDS]
            kept = [batch.column(c) for c in ("scene", "seq", "ts", "key")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(reasons, pa.string()), *floats], names=["scene", "seq", "ts", "key", "reason", *POSE_FIELDS])

    return checked.mapInArrow(run, DECODED_SCHEMA)
