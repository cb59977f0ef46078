"""WARC archives: exact round trips, revisits, and the order of the index.

All pages are invented for these tests.
"""

import base64
import datetime as dt
import glob
import gzip
import hashlib
import random
from collections import defaultdict

import pytest

from gapwatch.llm.warc import archived_pages, capture_index, merge_runs, read_archive, url_key, write_archive

SCHEMA = "capture_id long, url string, payload string, captured_at timestamp, digest string, target int"
DAY = dt.datetime(2026, 5, 4, 12)


@pytest.fixture(scope="module")
def captures():
    r = random.Random(4)
    texts = [None, "", "\r\n\r\n", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "ü漢😀" * 50, "x" * 100_000, "\n", " ", "{'a': 1}"]
    urls = [None, "", "http://a.example.com/x?q=1#top", "HTTPS://A.Example.com/x?q=1", "no scheme", "http://b.example.org/a b\r\nWARC-Type: x", "http://b.example.org: 80/ü"]
    rows = [(i, r.choice(urls), r.choice(texts), DAY + dt.timedelta(microseconds=r.randrange(5)), "own", 1) for i in range(120)]
    return rows + [rows[3], rows[119], (None, urls[2], "", DAY, None, None), (500, urls[2], "only", DAY, None, None)]


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 3])
def test_archives_return_what_was_written(spark, captures, scratch, least):
    path = write_archive(spark.createDataFrame(captures, SCHEMA).repartition(4), f"{scratch}/warc", least)
    found = read_archive(spark, path).collect()
    largest = defaultdict(int)
    for i, _, text, *_ in captures:
        largest[text or ""] = max(largest[text or ""], i or 0)
    expected = []
    for i, url, text, at, *_ in captures:
        text = text or ""
        size, holder = len(text.encode()), largest[text]
        same = size < least or i == holder
        url = None if url is None else url.replace("\r\n", "").replace(" ", "%20")
        expected.append((i, url, at, "response" if same else "revisit", None if same else holder, text if same else None, size, sha1(text)))
    assert sorted(map(str, (tuple(f)[:8] for f in found))) == sorted(map(str, expected))


def test_index_is_in_order_and_finds_records(spark, captures, scratch):
    path = write_archive(spark.createDataFrame(captures, SCHEMA).repartition(6), f"{scratch}/warc")
    rows = capture_index(read_archive(spark, path)).collect()
    order = [(r.url_key, r.captured_at, r.capture_id is not None, r.capture_id) for r in rows]
    assert len(rows) == len(captures) and order == sorted(order)
    files = {f: gzip.open(f).read() for f in glob.glob(f"{path}/*.gz")}
    assert sum(r.record_bytes for r in rows) == sum(map(len, files.values()))
    for r in rows:
        record = files[r.file.removeprefix("file:").replace("///", "/")][r.offset : r.offset + r.record_bytes]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"<urn:capture:{'' if r.capture_id is None else r.capture_id}>\r\n".encode() in record


def test_url_keys(spark):
    urls = ["http://www.Example.com/A?b=/c#d", "https://example.com", "//x", "a.b/c", "", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(url_key(df.url)).collect()] == ["com,example,www)/A?b=/c", "com,example)", ")//x", "b,a)/c", ")", ""]


def test_runs_merge_as_a_sort_would():
    r = random.Random(9)
    for count in [0, 1, 2, 3, 7, 8, 33]:
        runs = [sorted(r.randrange(20) for _ in range(r.randrange(1, 9))) for _ in range(count)]
        keys = [k for run in runs for k in run]
        starts = [sum(map(len, runs[:i])) for i in range(count)]
        assert merge_runs(keys, starts) == sorted(range(len(keys)), key=keys.__getitem__)


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert archived_pages(spark, scratch).count() == 0


def test_all_pages_are_archived(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet").collect()
    found = {r.page_id: r for r in archived_pages(spark, sf_small).collect()}
    assert len(found) == len(pages)
    for page in pages:
        row = found[page.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len((page.html or "").encode()), sha1(page.html))
