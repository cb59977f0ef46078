"""Readers of the corpus tables and the Arrow step that most operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Code points of text that one step inside a task holds at once.
SLICE_CHARS = 2_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with their texts, each part bounded by ``SLICE_CHARS``.

    Null texts come out empty.  One text longer than the bound is a part of
    its own.
    """
    texts = batch.column(column)
    sizes = pc.utf8_length(texts).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate([*sizes, SLICE_CHARS + 1]):
        if i > start and held + size > SLICE_CHARS:
            yield batch.slice(start, i - start), [t or "" for t in texts.slice(start, i - start).to_pylist()]
            start, held = i, 0
        held += size


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list[str]], dict[str, object]]],
    added: T.StructType,
    column: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Append columns computed from whole texts, without a shuffle.

    ``start`` runs once per task and returns the function that turns a list of
    texts into the new columns.  ``keep`` names the input columns passed on
    (all by default); an input column named like a new one is replaced.
    """
    new = {f.name.lower() for f in added}
    passed = [f for f in docs.schema if (keep is None or f.name in keep) and f.name.lower() not in new]
    schema = T.StructType(passed + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work = start()
        types = {f.name: to_arrow_type(f.dataType) for f in added}
        for batch in batches:
            for part, texts in slices(batch, column):
                columns = work(texts)
                arrays = [part.column(f.name) for f in passed]
                arrays += [pa.array(columns[f.name], types[f.name]) for f in added]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    wanted = dict.fromkeys([f.name for f in passed] + [column])
    return docs.select(*[f"`{c}`" for c in wanted]).mapInArrow(run, schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and reread it.

    Later steps then start from the files, whichever executors are lost.
    """
    from gapwatch.session import run_dir

    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
