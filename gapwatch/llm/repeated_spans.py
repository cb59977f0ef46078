"""Removal of passages that repeat across documents, by runs of sentences.

Runs of at least three consecutive parts and 20 words are hashed from every
part on, and up to every part, and compared over the whole corpus.  The document
with the smallest id keeps a repeated run; elsewhere, and where a document
repeats itself, its parts are removed.  A part is a sentence, or a piece of one
of more than seven words.  Where a sentence is cut depends only on the six words
before and after, so a passage falls into the same parts wherever it stands.
Any passage of more than 51 words is therefore found, also from mid-sentence to
mid-sentence; at most 13 words at such an end stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.tables import map_texts, read, saved, slices

#: What ends a sentence, with the white space after it.
BREAK = re.compile(r"[.!?](?:\s+|$)|[。！？]\s*|\n\s*")

#: Words after which an overlong sentence is cut at the latest.
MOST_WORDS = 7

#: Thai to Lao, Burmese, Khmer, kana and Chinese characters: no spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_CHARACTER_OR_WORD = rf"(?:[{_UNSPACED}]|[^\s{_UNSPACED}]+)"

#: Words with the white space around them, without and with such characters.
_SPACED_WORD = re.compile(r"\s*\S+\s*")
_ANY_WORD = re.compile(rf"\s*{_CHARACTER_OR_WORD}\s*")
_ANY_BARE_WORD = re.compile(_CHARACTER_OR_WORD)


def cuts(words: list[str]) -> list[int]:
    """Places to cut an overlong sentence: after the least hash of every window.

    Equal hashes count as less the later they stand.
    """
    from xxhash import xxh32_intdigest

    keys = [(xxh32_intdigest(w) << 32) - i for i, w in enumerate(words)]
    least = set(map(min, *(keys[k:] for k in range(MOST_WORDS))))
    return [i for i, key in enumerate(keys, 1) if key in least]


def sentences(text: str) -> tuple[list[str], list[list[str]]]:
    """Parts of a text with the white space after them, and their words.

    In scripts without spaces between words, each character counts as a word.
    """
    if text.isascii() or not _ANY_UNSPACED.search(text):
        split, word = str.split, _SPACED_WORD
    else:
        split, word = _ANY_BARE_WORD.findall, _ANY_WORD
    parts, words, start = [], [], 0
    for end in [*(m.end() for m in BREAK.finditer(text)), len(text)]:
        part = text[start:end]
        start = end
        own = split(part)
        if len(own) > MOST_WORDS:
            pieces = word.findall(part)
            # The last word ends the sentence, so it is no place to choose.
            for a, b in pairwise([0, *cuts(own[:-1]), len(own)]):
                parts.append("".join(pieces[a:b]))
                words.append(own[a:b])
        elif own:
            parts.append(part)
            words.append(own)
        elif parts:
            parts[-1] += part
        elif part:
            parts.append(part)
            words.append([])
    return parts, words


def spans(sizes: list[int], least: int, least_words: int) -> list[tuple[int, int]]:
    """The shortest run from each sentence on and up to each sentence."""
    before = [0, *accumulate(sizes)]
    found = dict()
    end = least
    for start in range(len(sizes) - least + 1):
        end = max(end, start + least)
        while end <= len(sizes) and before[end] - before[start] < least_words:
            end += 1
        if end > len(sizes):
            break
        found[start, end] = None
    start = 0
    for end in range(least, len(sizes) + 1):
        while start + 1 + least <= end and before[end] - before[start + 1] >= least_words:
            start += 1
        if before[end] - before[start] >= least_words:
            found[start, end] = None
    return list(found)


def runs(words: list[list[str]], least: int, least_words: int) -> list[tuple[int, int, int]]:
    """Runs in order of their start: (signed 64-bit hash, first sentence, end)."""
    from xxhash import xxh3_64_digest, xxh3_64_intdigest

    keys = [xxh3_64_digest(" ".join(w)) for w in words]
    out = []
    for start, end in sorted(spans([len(w) for w in words], least, least_words)):
        value = xxh3_64_intdigest(b"".join(keys[start:end]))
        out.append((value - (1 << 64) if value >> 63 else value, start, end))
    return out


def without_repeats(text: str, elsewhere: set[int], least: int, least_words: int) -> tuple[str, int]:
    """The text without sentences under a run found elsewhere or further up."""
    parts, words = sentences(text)
    seen: set[int] = set()
    gone: set[int] = set()
    for value, start, end in runs(words, least, least_words):
        if value in elsewhere or value in seen:
            gone.update(range(start, end))
        seen.add(value)
    return "".join(p for i, p in enumerate(parts) if i not in gone), len(gone)


def remove_repeated_spans(docs: DataFrame, least: int = 3, least_words: int = 20) -> DataFrame:
    """Documents without the sentences that an earlier run of them covers.

    Returns all columns of ``docs`` with the new text, and ``n_removed``, the
    number of sentences removed (a column of this name is replaced).  Earlier
    means a smaller doc_id, or a place further up in the same document.  A null
    text stays null; texts without a run are kept as they are.  Rows that share an
    id count as one document and keep what they have in common; rows with a null
    id come last and count as one.  Different runs have equal hashes with a
    chance of n*n / 2**65 among n runs.
    """
    last = F.lit((1 << 63) - 1)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), "text")
    added = T.StructType([T.StructField("runs", T.ArrayType(T.LongType())), T.StructField("again", T.BooleanType())])

    def start():
        def work(texts: list[str]) -> dict[str, list]:
            found = [[r[0] for r in runs(sentences(t)[1], least, least_words)] for t in texts]
            single = [list(dict.fromkeys(f)) for f in found]
            return {"runs": single, "again": [len(s) < len(f) for s, f in zip(single, found)]}

        return work

    hashed = saved(map_texts(keyed, start, added, keep=["doc"]), "sentence-runs")
    each = hashed.select("doc", F.explode("runs").alias("run"))
    firsts = each.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("latest"))
    # From a written table the join can split a very common run.
    repeated = saved(firsts.where("latest > first").select("run", "first"), "repeated-runs")
    later = each.join(repeated, "run").where("doc > first").select("doc", "run")
    own = hashed.where("again").select("doc", F.lit(None).cast("long").alias("run"))
    marked = later.union(own).groupBy("doc").agg(F.collect_set("run").alias("elsewhere"))

    names = [f.name for f in docs.schema if f.name.lower() != "n_removed"]
    rows = keyed_rows(docs, names, last).join(marked, "doc", "left").select("row.*", F.col("elsewhere").alias("_elsewhere"))
    schema = T.StructType([f for f in docs.schema if f.name in names] + [T.StructField("n_removed", T.LongType())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                marks = part.column(part.num_columns - 1).to_pylist()
                done = [
                    (t, 0) if m is None else without_repeats(t, set(m), least, least_words) for t, m in zip(texts, marks)
                ]
                nulls = part.column("text").is_null().to_pylist()
                new = {
                    "text": pa.array([None if n else t for n, (t, _) in zip(nulls, done)], part.column("text").type),
                    "n_removed": pa.array([n for _, n in done], pa.int64()),
                }
                arrays = [new[n] if n in new else part.column(n) for n in schema.names]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return rows.mapInArrow(clean, schema)


def keyed_rows(docs: DataFrame, names: list[str], last: Column) -> DataFrame:
    """Whole rows in one column, so that no name clashes with the key's."""
    key = F.coalesce(F.col("doc_id").cast("long"), last).alias("doc")
    return docs.select(key, F.struct(*[f"`{n}`" for n in names]).alias("row"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their repeated passages removed."""
    return remove_repeated_spans(read(spark, folder, "documents").select("doc_id", "text"))
