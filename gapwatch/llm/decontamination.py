"""Documents that contain benchmark items, found by SimHash windows.

Each item is represented by three windows of its words (head, middle, tail),
of the largest standard size within half its length: a copy that lost a fifth
of its words at the edges, or had one word changed, still holds one of them
whole.  Windows of the same sizes slide over every document, word by word.
Fingerprints are cut into four blocks of 16 bits, one more than the bits that
may differ, so a pair within the radius agrees in one block and is found in its
index.  Every hit is then verified on exact five-word shingles, weighted by how
often they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.tables import map_texts, read

#: Standard window sizes in words.  Counts of ones fit a byte up to 255.
SIZES = [2, 3, 5, 7, 10, 14, 20, 28, 40, 56, 80, 112, 160, 224]

RADIUS = 3

#: Words whose fingerprints are made at once (64 bytes each, a few times over).
CHUNK_WORDS = 200_000

#: Items held by a task at once; more are worked through in blocks.
BLOCK_ITEMS = 20_000

#: Word hashes that a Python worker remembers.
CACHE_WORDS = 200_000

_hashes: dict[str, int] = {}


def word_hashes(words: list[str]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    new = set(words) - _hashes.keys()
    if len(_hashes) + len(new) > CACHE_WORDS:
        _hashes.clear()
        new = set(words)
    _hashes.update((w, xxh3_64_intdigest(w)) for w in new)
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def window_prints(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Fingerprints of all windows of each size, by running sums modulo 256."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.uint8)
    np.cumsum(bits, axis=0, dtype=np.uint8, out=sums[1:])
    for size in sizes:
        if size <= len(hashes):
            ones = sums[size:] - sums[:-size]
            yield size, np.packbits(ones > size // 2, axis=1, bitorder="little").view(np.uint64)[:, 0]


def shingles(words: list[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[i:] for i in range(size))))


def similarity(item: Counter, found: list[tuple[str, ...]]) -> float:
    """Weighted Jaccard of an item and the stretch between its first and last shingle."""
    places = [i for i, s in enumerate(found) if s in item]
    if not places:
        return 0.0
    stretch = Counter(found[places[0] : places[-1] + 1])
    return (item & stretch).total() / (item | stretch).total()


@dataclass
class ItemIndex:
    """Windows of a block of items in one index per size and 16-bit block."""

    shingle: int
    least: float
    ids: list[int] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    counts: list[Counter] = field(default_factory=list)
    prints: dict[int, list[tuple[int, int, int]]] = field(default_factory=dict)

    def add(self, key: int, text: str | None) -> None:
        words = (text or "").lower().split()
        if len(words) < self.shingle:
            return
        size = max(s for s in SIZES if s <= max(2, len(words) // 2))
        ((_, prints),) = window_prints(word_hashes(words), [size])
        for start in sorted({0, (len(words) - size) // 2, len(words) - size}):
            self.prints.setdefault(size, []).append((int(prints[start]), len(self.ids), start))
        self.ids.append(key)
        self.lengths.append(len(words))
        self.counts.append(Counter(shingles(words, self.shingle)))

    def searcher(self):
        """A function from texts to the sorted ids of the items they contain."""
        tables = {}
        for size, windows in self.prints.items():
            prints = np.array([w[0] for w in windows], np.uint64)
            blocks = []
            for values in prints.view(np.uint16).reshape(-1, 4).T:
                order = np.argsort(values, kind="stable")
                starts = np.searchsorted(values[order], np.arange(65537))
                blocks.append((order, starts, np.diff(starts)))
            tables[size] = prints, [w[1:] for w in windows], blocks
        sizes = sorted(tables)

        def hits(hashes: np.ndarray) -> Iterator[tuple[int, int]]:
            """(place of an item's first word, item) for windows within the radius."""
            for size, found in window_prints(hashes, sizes):
                prints, windows, blocks = tables[size]
                parts = found.view(np.uint16).reshape(-1, 4)
                for block, (order, starts, many) in enumerate(blocks):
                    values = parts[:, block]
                    repeats = many[values]
                    places = np.flatnonzero(repeats)
                    each = repeats[places]
                    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    places = np.repeat(places, each)
                    which = order[starts[values[places]] + within]
                    near = np.bitwise_count(found[places] ^ prints[which]) <= RADIUS
                    for place, window in zip(places[near].tolist(), which[near].tolist()):
                        item, start = windows[window]
                        yield place - start, item

        def search(texts: list[str]) -> list[list[int]]:
            split = [t.lower().split() for t in texts]
            words = [w for s in split for w in s]
            ends = np.cumsum([len(s) for s in split])
            found: list[set[int]] = [set() for _ in texts]
            tried: set[tuple[int, int]] = set()
            hashes = word_hashes(words)
            for at in range(0, len(words), CHUNK_WORDS):
                for place, item in hits(hashes[at : at + CHUNK_WORDS + SIZES[-1]]):
                    # The window's middle lies in its document, whatever was cut off before.
                    place, length = at + place, self.lengths[item]
                    doc = int(np.searchsorted(ends, place + length // 2, side="right"))
                    if doc == len(texts) or item in found[doc] or (place, item) in tried:
                        continue
                    tried.add((place, item))
                    first, slack = int(ends[doc]) - len(split[doc]), length // 5
                    start = max(first, place - slack)
                    near = words[start : min(int(ends[doc]), place + length + slack)]
                    if similarity(self.counts[item], shingles(near, self.shingle)) >= self.least:
                        found[doc].add(item)
            return [sorted({self.ids[i] for i in f}) for f in found]

        return search


def mark_items(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """All columns of ``docs``, and ``item_ids``: the benchmark items in the text.

    ``items`` has (item_id, text).  A document contains an item if a stretch of
    its words has a weighted similarity of at least ``least`` on shingles of
    ``shingle`` words.  Words are lower-cased and parted by white space.  Null and
    empty texts contain nothing; items shorter than a shingle, or without an
    id, are never found.  Repeated rows stay; a column named item_ids is
    replaced.  Items are held by the tasks in blocks of ``BLOCK_ITEMS``, each of
    which is matched with all documents where they are read.
    """
    added = T.StructType([T.StructField("item_ids", T.ArrayType(T.LongType()))])
    rows: Iterator[Row] = items.select(F.col("item_id").cast("long"), "text").dropna().toLocalIterator()
    out = docs.withColumn("item_ids", F.array().cast("array<long>"))
    while block := list(islice(rows, BLOCK_ITEMS)):
        index = ItemIndex(shingle, least)
        for key, text in block:
            index.add(key, text)

        def start(index: ItemIndex = index):
            search = index.searcher()
            return lambda texts: {"item_ids": search(texts)}

        before = out.withColumnRenamed("item_ids", "_items_before")
        out = map_texts(before, start, added).withColumn(
            "item_ids", F.array_sort(F.array_union("_items_before", "item_ids"))
        )
        out = out.drop("_items_before")
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in each document; documents with any are not kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = mark_items(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("item_ids") == 0).alias("kept"), "item_ids")
