"""Token shards stored as wavelet matrices.

A wavelet matrix keeps one bit-plane per bit of the ids, most significant
first; after each plane the ids with a 0 move in front of those with a 1.  With
counts of ones per block of bits, any token, the number of times an id occurs
in a range, and the places where it occurs are read from the planes alone.

Each shard is one row of one Parquet file: its documents' ids and lengths, and
the matrix.  Spark writes the files, so a lost task leaves no partial shard and
any store that Spark can write to will do.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.tables import read, slices
from gapwatch.llm.vocabulary import id_encoder, tokenizer_path
from gapwatch.session import run_dir

#: Tokens in a shard, unless one document alone has more.
SHARD_TOKENS = 4_000_000

#: Bits between two stored counts of ones.
BLOCK_BITS = 512


class WaveletMatrix:
    """Access, counting and lookup over a sequence of token ids."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int]):
        self.length, self.planes, self.zeros = length, planes, zeros

    @cached_property
    def ranks(self) -> list[np.ndarray]:
        """Ones before each block of each plane."""
        counts = (np.bitwise_count(p).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.int64) for p in self.planes)
        return [np.concatenate([[0], np.cumsum(c)]) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if ids.size else 1
        planes, zeros = [], []
        for level in reversed(range(bits)):
            ones = (ids & ids.dtype.type(1 << level)).astype(bool)
            size = -(-max(1, ids.size) // BLOCK_BITS) * BLOCK_BITS // 8
            plane = np.zeros(size, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            plane[: packed.size] = packed
            planes.append(plane)
            ids = np.concatenate([ids[~ones], ids[ones]])
            zeros.append(int(ids.size - np.count_nonzero(ones)))
        return cls(int(ids.size), planes, zeros)

    def to_bytes(self) -> bytes:
        head = struct.pack(f"<4sIQ{len(self.zeros)}Q", b"WVM1", len(self.planes), self.length, *self.zeros)
        return head + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        mark, bits, length = struct.unpack_from("<4sIQ", data)
        if mark != b"WVM1":
            raise ValueError("not a wavelet matrix")
        zeros = list(struct.unpack_from(f"<{bits}Q", data, 16))
        body = np.frombuffer(data, np.uint8, offset=16 + 8 * bits)
        return cls(length, list(body.reshape(bits, -1)), zeros)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK_BITS
        start, whole = block * BLOCK_BITS // 8, end // 8
        found = int(self.ranks[level][block]) + int(np.bitwise_count(self.planes[level][start:whole]).sum())
        if end % 8:
            found += (int(self.planes[level][whole]) & ((1 << end % 8) - 1)).bit_count()
        return found

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.length:
            raise IndexError(index)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[index // 8]) >> (index % 8) & 1
            ones = self._ones(level, index)
            index = self.zeros[level] + ones if bit else index - ones
            value = 2 * value + bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            first, last = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + first, self.zeros[level] + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Times that ``token`` occurs in [start, end)."""
        first, last = self._range(token, start, self.length if end is None else end)
        return last - first

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) such bit of a plane."""
        counts = self.ranks[level]
        if not bit:
            counts = np.arange(len(counts)) * BLOCK_BITS - counts
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        part = self.planes[level][block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8]
        places = np.flatnonzero(np.unpackbits(part, bitorder="little") == bit)
        return block * BLOCK_BITS + int(places[nth - int(counts[block])])

    def occurrences(self, token: int) -> list[int]:
        """All places of ``token``, in order."""
        first, last = self._range(token, 0, self.length)
        out = []
        for place in range(first, last):
            for level in reversed(range(len(self.planes))):
                bit = token >> (len(self.planes) - 1 - level) & 1
                place = self._select(level, bit, place - self.zeros[level] * bit)
            out.append(place)
        return out

    def decode(self) -> np.ndarray:
        """The whole sequence: undo the moves from the last plane upwards."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[: self.zeros[level]]
            above[ones] = ids[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


SHARDS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("matrix", T.BinaryType()),
    ]
)


def write_shards(docs: DataFrame, path: str, folder: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise all texts in order of doc_id and write them as shards.

    A null text counts as empty and is its end id alone.  Null ids come
    first; rows that share an id are ordered by text; other columns are
    ignored.  An empty table writes no shard.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(path)
        partition = TaskContext.get().partitionId()
        keys: list[int] = []
        ids: list[bytes] = []
        part = held = 0

        def shard() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(ids), "<u4")
            small = tokens.astype(np.uint16) if tokens.max() < 1 << 16 else tokens
            row = [partition, part, tokens.size, list(keys), [len(b) // 4 for b in ids]]
            row.append(WaveletMatrix.build(small).to_bytes())
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            keys.clear()
            ids.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=SHARDS.names)

        for batch in batches:
            for rows, texts in slices(batch):
                for key, data in zip(rows.column("doc_id").to_pylist(), encode(texts)):
                    if ids and held + len(data) // 4 >= shard_tokens:
                        yield shard()
                        part, held = part + 1, 0
                    keys.append(key)
                    ids.append(data + end)
                    held += len(data) // 4 + 1
        if ids:
            yield shard()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    writer = ordered.mapInArrow(run, SHARDS).write.option("maxRecordsPerFile", 1).option("compression", "zstd")
    writer.parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of shards: (doc_id, start, ids).

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(folder)
    # One row per shard: the running total over them is small.
    order = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select(
        "partition", "part", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                partition, part, keys, lengths, matrix = (batch.column(i)[row].as_py() for i in range(5))
                data = WaveletMatrix.from_bytes(matrix).decode().astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                for i in range(0, len(keys), 2000):
                    j = min(i + 2000, len(keys))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([partition] * (j - i), pa.int32()),
                            pa.array([part] * (j - i), pa.int32()),
                            pa.array(keys[i:j], pa.int64()),
                            pa.array(starts[i:j], pa.int64()),
                            pa.array([data[4 * a : 4 * b] for a, b in zip(starts[i:j], ends[i:j])], pa.binary()),
                        ],
                        names=["partition", "part", "doc_id", "local", "ids"],
                    )

    decoded = shards.select("partition", "part", "doc_ids", "lengths", "matrix").mapInArrow(
        run, "partition int, part int, doc_id long, local long, ids binary"
    )
    return decoded.join(F.broadcast(before), ["partition", "part"]).select(
        "doc_id", (F.col("before") + F.col("local")).alias("start"), "ids"
    )


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards, and what reading them back gives."""
    shards = run_dir(spark, "token-shards")
    write_shards(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), shards)
    return read_documents(spark, shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
