"""Web captures as WARC archives, and a global index of them.

Captures are written as WARC 1.1 records by Spark's text writer, so archives
can lie in any store that Spark reaches and a lost task is written again.  A
payload that occurs more than once is kept in one ``response`` record; the others
are ``revisit`` records that refer to it.

The index is built from the archives alone.  Every task that reads some of them
leaves a run of index entries in order of URL key, time and id.  The runs are
dealt out by ranges of that order, and the pieces of runs that meet in a range
are merged by a tree of losers, so that each URL's captures follow each other
through the whole index.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.tables import read, saved
from gapwatch.session import run_dir

END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_ORDER = ["url_key", "captured_at", "capture_id"]


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: each five hexadecimal digits make four of it."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """What captures of one page share: the host's labels from the right, then
    the path and query; ``http://www.Example.com/a#b`` gives ``com,example,www)/a``."""
    rest = F.regexp_replace(url, "^[^/?#]*://|#.*$", "")
    host = F.lower(F.regexp_extract(rest, "^[^/?]*", 0))
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.coalesce(F.concat(labels, F.lit(")"), F.regexp_extract(rest, "^[^/?]*(.*)$", 1)), F.lit(""))


def _headers(*fields: tuple[str, Column | str]) -> Column:
    """Header lines, without those whose value is null."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")) for name, value in fields]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def _record_id(capture_id: Column | str) -> Column:
    return F.format_string("<urn:capture:%s>", F.coalesce(F.col(capture_id).cast("string"), F.lit("")))


def revisits(captures: DataFrame, least_bytes: int) -> DataFrame:
    """Captures whose payload a capture with a larger id has too: (capture_id,
    digest), and the ``original`` that holds it, with its url and time.

    Payloads themselves take no part, only their digests.
    """
    small = saved(captures.select("capture_id", "digest", "payload_bytes", "target", "captured_at"), "payload-digests")
    shared = small.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.max("capture_id").alias("original"),
        F.max_by(F.struct("target", "captured_at"), "capture_id").alias("first"),
        F.count("*").alias("captures"),
    )
    shared = saved(shared.where("captures > 1 and original is not null").drop("captures"), "shared-payloads")
    later = small.join(shared, "digest").where(~F.col("capture_id").eqNullSafe(F.col("original")))
    found = later.select("capture_id", "digest", "original", F.col("first.target").alias("original_target"), F.col("first.captured_at").alias("original_at"))
    return saved(found.distinct(), "revisits")


def write_archive(captures: DataFrame, path: str, least_bytes: int = 0) -> str:
    """Write a WARC record for each capture into gzipped files under ``path``.

    ``captures`` has capture_id (long), url, payload (string) and captured_at.  Of
    captures with equal payloads of at least ``least_bytes`` bytes, that with the
    largest id is a response and the others revisit it.  Rows that share this
    largest id are all responses, and so are all of a payload whose captures have
    no id.  A null payload is empty.  A record of a null url has no target.
    Other columns are ignored.
    """
    payload = F.coalesce("payload", F.lit(""))
    # Header lines cannot hold line ends, which are no part of a URL either.
    target = F.regexp_replace(F.regexp_replace("url", "[\t\r\n]", ""), " ", "%20")
    rows = captures.select(
        "capture_id", payload.alias("payload"), target.alias("target"), "captured_at",
        base32_sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    again = revisits(rows, least_bytes).withColumnRenamed("capture_id", "_id").withColumnRenamed("digest", "_digest")
    rows = rows.join(again, F.col("capture_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")

    def date(moment: str) -> Column:
        return F.date_format(F.to_utc_timestamp(moment, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

    # An id of this archive stands in front of every record, and nowhere else.
    start = f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{uuid.uuid4()}>\r\n"
    revisit = F.col("_digest").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _headers(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("payload_bytes").cast("string"))),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    fields = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id("capture_id")),
        ("WARC-Target-URI", F.col("target")),
        ("WARC-Date", date("captured_at")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, IDENTICAL)),
        ("WARC-Refers-To", F.when(revisit, _record_id("original"))),
        ("WARC-Refers-To-Target-URI", F.col("original_target")),
        ("WARC-Refers-To-Date", date("original_at")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    records = rows.select(F.concat(F.lit(start), fields, F.lit("\r\n"), block).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive that ``write_archive`` made.

    Columns: capture_id, url, captured_at, record_type, refers_to (the id of the
    capture that holds a revisit's payload), payload (null for revisits),
    payload_bytes and payload_digest of the full payload, and the ``file`` and
    ``record_bytes`` of the record.  A response's figures are those of the payload
    that was read.  A record of another length than it says fails the read.
    """
    first = spark.read.text(path).where(F.col("value").startswith("WARC-Warcinfo-ID: ")).first()
    start = f"WARC/1.1\r\n{first.value}\r\n" if first else "WARC/1.1\r\n"
    pieces = spark.read.option("lineSep", start).text(path).where("value <> ''")

    def after(text: str, head: str) -> Column:
        return F.substring(text, F.length(head) + len(END) + 1, F.length(text))

    parts = pieces.select(
        F.col("_metadata.file_path").alias("file"), (F.octet_length("value") + len(start)).cast("long").alias("record_bytes"),
        "value", F.substring_index("value", END, 1).alias("head"),
    )
    parts = parts.select("file", "record_bytes", F.str_to_map("head", F.lit("\r\n"), F.lit(": ")).alias("field"), after("value", "head").alias("rest"))
    parts = parts.select("*", F.substring_index("rest", END, 1).alias("http"))
    body = after("rest", "http")
    whole = F.octet_length("rest") == F.col("field")["Content-Length"].cast("int") + len(END)
    response = F.col("field")["WARC-Type"] == "response"
    payload = F.when(~whole, F.raise_error(F.lit("damaged WARC record"))).when(response, F.substring(body, F.lit(1), F.length(body) - len(END)))
    number = F.nullif(F.regexp_extract("http", r"Content-Length: (\d+)", 1), F.lit("")).cast("long")

    def capture(name: str) -> Column:
        return F.nullif(F.regexp_extract(F.col("field")[name], "<urn:capture:(.*)>", 1), F.lit("")).cast("long")

    records = parts.select(
        capture("WARC-Record-ID").alias("capture_id"),
        F.col("field")["WARC-Target-URI"].alias("url"),
        F.to_timestamp(F.col("field")["WARC-Date"]).alias("captured_at"),
        F.col("field")["WARC-Type"].alias("record_type"),
        capture("WARC-Refers-To").alias("refers_to"),
        payload.alias("payload"), number.alias("_bytes"),
        F.substring(F.col("field")["WARC-Payload-Digest"], 6, 32).alias("_digest"), "file", "record_bytes",
    )
    return records.select(
        "capture_id", "url", "captured_at", "record_type", "refers_to", "payload",
        F.coalesce(F.octet_length("payload").cast("long"), "_bytes").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), "_digest").alias("payload_digest"), "file", "record_bytes",
    )


def merge_runs(keys: list, starts: list[int]) -> list[int]:
    """Places of all keys in order; each run, which begins at one of ``starts``, is
    in order already.

    Runs meet in a tree whose nodes keep the loser of their match, so the next key
    takes one match for each level.  Equal keys stay in the order of their runs.
    """
    count = len(starts)
    ends, at = [*starts[1:], len(keys)], list(starts)
    heads = [(keys[place], run) for run, place in enumerate(starts)]
    losers: list[int | None] = [None] * count

    def play(run: int) -> int | None:
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other is None:
                losers[node] = run
                return None
            if heads[run] is None or (heads[other] is not None and heads[other] < heads[run]):
                losers[node], run = run, other
            node //= 2
        return run

    winner = None
    for run in range(count):
        winner = play(run)
    order = []
    while winner is not None and heads[winner] is not None:
        place = at[winner]
        order.append(place)
        at[winner] = place = place + 1
        heads[winner] = (keys[place], winner) if place < ends[winner] else None
        winner = play(winner)
    return order


def _merged_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of one range of the index, merged from the runs they come in."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    names, moments, ids = (table.column(c).to_pylist() for c in INDEX_ORDER)
    keys = [(name, moment is not None, moment, i is not None, i) for name, moment, i in zip(names, moments, ids)]
    starts = [0] if keys else []
    starts += [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    yield from table.take(pa.array(merge_runs(keys, starts), pa.int64())).combine_chunks().to_batches()


def capture_index(records: DataFrame) -> DataFrame:
    """Entries of all records in order of ``url_key``, captured_at and capture_id,
    within and across partitions.  ``offset`` is the record's place in its
    uncompressed file.

    The id is part of the order, so a URL with any number of captures is spread
    over several ranges.  Nulls come first; repeated records stay.
    """
    plain = records.drop("payload").select(
        url_key(F.col("url")).alias("url_key"), F.unix_micros("captured_at").alias("captured_at"), "capture_id", "url",
        "record_type", "refers_to", "payload_bytes", "payload_digest", "file", "record_bytes",
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Compressed files are read whole, each from start to end.
        file, at = None, 0
        for batch in batches:
            offsets = []
            for name, size in zip(batch.column("file").to_pylist(), batch.column("record_bytes").to_pylist()):
                if name != file:
                    file, at = name, 0
                offsets.append(at)
                at += size
            yield batch.append_column("offset", pa.array(offsets, pa.int64()))

    schema = T.StructType([*plain.schema, T.StructField("offset", T.LongType())])
    runs = saved(plain.mapInArrow(place, schema).sortWithinPartitions(*INDEX_ORDER), "index-runs")
    merged = runs.repartitionByRange(*INDEX_ORDER).mapInArrow(_merged_range, schema)
    return merged.withColumn("captured_at", F.timestamp_micros("captured_at"))


def archived_pages(spark: SparkSession, folder: str, captured_at: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Archive all pages and return the archive's index.

    The pages have no time of their own: all get ``captured_at``, by default now.
    """
    moment = captured_at or dt.datetime.now(dt.timezone.utc)
    captures = read(spark, folder, "pages").select(
        F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload"), F.lit(moment).alias("captured_at")
    )
    path = write_archive(captures, out or run_dir(spark, "archive"))
    return capture_index(read_archive(spark, path)).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "file", "offset", "record_bytes"
    )
