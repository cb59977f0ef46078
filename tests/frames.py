"""Order-free comparison of result tables from Spark and DuckDB."""

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["pose_log", "pose_records", "pose_messages", "command_records", "schema_versions"]


def duck_connection(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "∅"
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        if float(v).is_integer() and abs(v) < 1e15:
            return str(int(v))
        return format(float(v), ".9g")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, bool | np.bool_):
        return str(bool(v))
    if isinstance(v, int | np.integer):
        return str(int(v))
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return str(ts.value // 1000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bytes | bytearray):
        return bytes(v).hex().upper()
    return str(v)


def _norm_date(v):
    if v is None or v is pd.NaT:
        return "∅"
    return pd.Timestamp(v).date().isoformat()


def rows_of(pdf, columns, date_columns=()):
    fns = [_norm_date if c in date_columns else _norm for c in columns]
    return sorted(
        tuple(f(v) for f, v in zip(fns, row)) for row in pdf[columns].itertuples(index=False, name=None)
    )


def spark_rows(df):
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def duck_rows(con, text):
    """Rows of a DuckDB query with NULL as None and NaN kept apart."""
    cur = con.execute(text)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def assert_same(spark_df, duck_pdf, context=""):
    columns = spark_df.columns
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = rows_of(spark_rows(spark_df), columns, dates)
    want = rows_of(duck_pdf, columns, dates)
    assert len(got) == len(want), f"{context}: {len(got)} rows vs {len(want)} expected"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{context}: {len(diffs)} rows differ, first {diffs[:3]}"
