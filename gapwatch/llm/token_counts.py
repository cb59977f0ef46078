"""Exact BPE token counts of whole texts by rank-synchronous array merging.

The pre-tokens of a batch lie end to end in one numpy array of symbols.  In
every step each pre-token applies its own lowest-ranked pair, at all places
at once; the symbols that survive are its tokens.  Only counts are kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.tables import map_texts, read
from gapwatch.llm.vocabulary import PieceCache, byte_symbols, pre_tokenizer, special_strings, tokenizer_path

_NONE = np.iinfo(np.int64).max


class Merges:
    """The merge table as sorted arrays, and the merging itself."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m if isinstance(m, (list, tuple)) else m.split(" ") for m in merges]
        self.base = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        out = lengths.copy()
        live = np.flatnonzero(lengths > 1)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.base[data[np.repeat(lengths > 1, lengths)]]
        sizes = lengths[live]
        while live.size:
            ends = np.cumsum(sizes)
            starts = ends - sizes
            key = symbols * self.width
            key[:-1] += symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[at] == key, self.ranks[at], _NONE)
            rank[ends - 1] = _NONE
            lowest = np.minimum.reduceat(rank, starts)
            going = lowest < _NONE
            out[live[~going]] = sizes[~going]
            merge = (rank == np.repeat(lowest, sizes)) & (rank < _NONE)
            # In a run such as "aaa" the pairs overlap: take every second one.
            place = np.flatnonzero(merge)
            if place.size:
                fresh = np.r_[True, np.diff(place) > 1]
                run_start = place[np.maximum.accumulate(np.where(fresh, np.arange(place.size), 0))]
                place = place[(place - run_start) % 2 == 0]
            symbols[place] = self.made[rank[place]]
            kept = np.repeat(going, sizes)
            kept[place + 1] = False
            sizes = np.add.reduceat(kept.astype(np.int64), starts)[going]
            symbols, live = symbols[kept], live[going]
        return out


_open: dict[str, PieceCache] = {}


def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Texts to their token counts, for a byte-level BPE file at ``path``."""
    if path not in _open:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = Merges(model["vocab"], model["merges"])
        specials = special_strings(path)
        cut = pre_tokenizer(path)
        split_special = re.compile("(" + "|".join(map(re.escape, specials)) + ")").split if specials else None

        def encode(pieces: list[str]) -> list[int]:
            words: dict[str, int] = {}
            uses: list[list[int]] = []
            special = []
            for piece in pieces:
                parts, n = [piece], 0
                if split_special and any(s in piece for s in specials):
                    parts = split_special(piece)
                    n, parts = len(parts) // 2, parts[::2]
                special.append(n)
                uses.append([words.setdefault(w, len(words)) for p in parts for w in cut(p)])
            found = merges.counts([w.encode() for w in words]).tolist() if words else []
            return [n + sum(found[i] for i in use) for n, use in zip(special, uses)]

        _open[path] = PieceCache(encode, sum, specials)
    return _open[path].look_up


def count_tokens(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    Returns (doc_id, n_bytes, n_tokens, over_limit), one row per input row.  A
    null text counts as empty; null ids and repeated rows pass through; other
    columns are ignored.
    """
    added = T.StructType([T.StructField("n_tokens", T.LongType())])

    def start():
        count = token_counter(path)
        return lambda texts: {"n_tokens": count(texts)}

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = map_texts(sized, start, added, keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
