"""Packing of tokenised documents into fixed windows by best-fit decreasing.

Overlong documents are first cut into full windows.  What is left of each
document goes, longest first, into the open window with the least room that
still holds it; a segment tree over remaining capacities finds that window.
Windows that stay short are then filled up by cutting the emptiest ones, and
the one remainder of a block is laid out in lengths that are powers of two,
which need no padding.  Documents are packed where they are read, in blocks
of bounded size, so nothing is shuffled and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.tables import read, slices
from gapwatch.llm.vocabulary import id_encoder, tokenizer_path

#: Token ids packed together: 32 MB in a task.
BLOCK_TOKENS = 4_000_000

#: A part of a document: (document, first id, number of ids).
Piece = tuple[int, int, int]


class Capacities:
    """A segment tree over remaining capacities, counting the open windows."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove the window with the least capacity of at least ``need``."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._change(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit(lengths: list[int], window: int) -> list[list[Piece]]:
    """Windows of pieces that cover every document once."""
    full: list[list[Piece]] = []
    rest: list[Piece] = []
    for doc, length in enumerate(lengths):
        cut = length - length % window
        full.extend([(doc, start, window)] for start in range(0, cut, window))
        if length > cut:
            rest.append((doc, cut, length - cut))
    rest.sort(key=lambda p: -p[2])
    opened: list[list[Piece]] = []
    capacities = Capacities(window)
    for piece in rest:
        found = capacities.take_tightest(piece[2])
        if found is None:
            opened.append([])
            found = window, len(opened) - 1
        opened[found[1]].append(piece)
        if found[0] > piece[2]:
            capacities.add(found[0] - piece[2], found[1])
    return full + fill_up(opened, window)


def fill_up(opened: list[list[Piece]], window: int) -> list[list[Piece]]:
    """Fill short windows from the emptiest; split the last by powers of two."""
    used = [sum(p[2] for p in pieces) for pieces in opened]
    done = [pieces for pieces, n in zip(opened, used) if n == window]
    short = sorted((n, i) for i, n in enumerate(used) if n < window)
    loose: list[Piece] = []
    low, high = 0, len(short) - 1
    while low <= high:
        room, target = window - short[high][0], opened[short[high][1]]
        while room and (loose or low < high):
            if not loose:
                loose = opened[short[low][1]][::-1]
                low += 1
            doc, start, length = loose.pop()
            put = min(room, length)
            target.append((doc, start, put))
            room -= put
            if put < length:
                loose.append((doc, start + put, length - put))
        if room:
            loose = target[::-1]
        else:
            done.append(target)
        high -= 1
    left = sum(p[2] for p in loose)
    while left:
        part = min(window, 1 << (left.bit_length() - 1))
        left -= part
        pieces = []
        while part:
            doc, start, length = loose.pop()
            put = min(part, length)
            pieces.append((doc, start, put))
            part -= put
            if put < length:
                loose.append((doc, start + put, length - put))
        done.append(pieces)
    return done


PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


def pack(docs: DataFrame, path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all texts, each followed by ``end_id``, into windows of tokens.

    Returns one row per piece: (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset), with ``ids`` as little-endian unsigned 32-bit
    integers.  A null text counts as empty and is its end id alone; null ids
    and repeated rows are packed like any other row; an empty table gives no
    rows; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(path)
        sequence = TaskContext.get().partitionId() << 40
        keys: list[int] = []
        ids: list[bytes] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            columns: list[list] = [[] for _ in PIECES]
            size = 0
            for pieces in best_fit([len(b) // 4 for b in ids], window):
                offset = 0
                for doc, start, length in pieces:
                    part = ids[doc][4 * start : 4 * (start + length)]
                    row = (keys[doc], start, length, part, len(ids[doc]) // 4, sequence, offset)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
                sequence += 1
                size += offset
                if size >= BLOCK_TOKENS // 4:
                    yield rows(columns)
                    columns, size = [[] for _ in PIECES], 0
            if size:
                yield rows(columns)
            keys.clear()
            ids.clear()

        for batch in batches:
            for part, texts in slices(batch):
                for key, data in zip(part.column("doc_id").to_pylist(), encode(texts)):
                    keys.append(key)
                    ids.append(data + end)
                    held += len(data) // 4 + 1
                    if held >= BLOCK_TOKENS:
                        yield from flush()
                        held = 0
        yield from flush()

    def rows(columns: list[list]) -> pa.RecordBatch:
        kinds = [pa.binary() if f.name == "ids" else pa.int64() for f in PIECES]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=PIECES.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document lies in windows of 2048 tokens."""
    pieces = pack(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
