"""Near-duplicate groups from SimHash fingerprints of word shingles.

Fingerprints that differ in at most three of 64 bits differ in at most three
of their eight bytes.  The inverted index therefore posts each fingerprint
under four byte positions at a time, for the 14 sets of positions below: any
three bytes can differ and one set is still untouched.  Pairs that meet under
a posting are tallied by the bytes they share in place, must reach the five
that are guaranteed, and are then verified bit by bit.  Equal fingerprints are
one node, so copies are never paired with each other.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.components import component_labels
from gapwatch.llm.tables import map_texts, read, saved

#: Sets of four byte positions whose numbers cancel out under exclusive or.
#: Every three positions lie in exactly one set, and so miss its complement.
POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def fingerprints(texts: list[str], words_per_shingle: int) -> np.ndarray:
    """64-bit fingerprints: each bit is the majority of the shingles' hashes."""
    import xxhash

    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        words = text.encode().lower().split()
        if not words:
            continue
        shingles = zip(*(words[k:] for k in range(words_per_shingle)))
        joined = map(b" ".join, shingles if len(words) >= words_per_shingle else [words])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), np.uint64)
        ones = np.zeros(64, np.int64)
        for k in range(0, hashes.size, 1 << 20):
            part = hashes[k : k + (1 << 20)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > hashes.size, bitorder="little").view(np.uint64)[0]
    return out


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints within ``max_bits`` (at most 3)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees distances up to 3 bits")

    def posting(number: int, positions: tuple[int, ...]):
        parts = [F.shiftleft(F.shiftright("fingerprint", 8 * p).bitwiseAND(255), 8 * i) for i, p in enumerate(positions)]
        return reduce(add, parts) + F.lit(number << 32)

    postings = prints.select(
        "fingerprint", F.explode(F.array(*[posting(i, p) for i, p in enumerate(POSITIONS)])).alias("posting")
    )
    a = postings.select("posting", F.col("fingerprint").alias("a"))
    b = postings.select("posting", F.col("fingerprint").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = reduce(add, [(F.shiftright(differing, 8 * p).bitwiseAND(255) == 0).cast("int") for p in range(8)])
    near = (F.col("a") < F.col("b")) & (shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)
    return a.join(b, "posting").where(near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    differing bits reach.  Null and empty texts have fingerprint zero and are
    linked like any other.  Repeated rows stay; a null id takes part in links
    but names no group unless the group has no other id, where it is null.
    """
    added = T.StructType([T.StructField("fingerprint", T.LongType())])

    def start():
        return lambda texts: {"fingerprint": fingerprints(texts, words_per_shingle).view(np.int64)}

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = saved(map_texts(keyed, start, added, keep=["doc_id"]), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = component_labels(close_pairs(nodes.select("fingerprint"), max_bits))
    rooted = nodes.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("root")
    )
    # From written tables the join can split a very large component.
    rooted = saved(rooted, "fingerprint-roots")
    roots = saved(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    groups = rooted.join(roots, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints in hexadecimal."""
    found = near_duplicate_groups(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
