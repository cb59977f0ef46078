"""Quality rules: repetition, and distance from the language's usual histogram.

A text's shares of character classes and of common words are compared with
those of all texts in its language by the Jensen-Shannon distance.  Markup,
shouting, tables and word lists lie far from prose.  Short texts, whose shares
say little, and languages with little text are not judged this way.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.tables import map_texts, read, saved

#: The most common words of English, German, French and Spanish prose.
COMMON_WORDS = (
    "the of and to in a is that for it was on with he be by at have are this not but had his they from she which or "
    "der die und das von zu mit sich des auf für ist im dem nicht ein eine als auch es an er hat aus bei "
    "le la les et de des du un une en est que qui dans pour pas sur au plus par ce il avec son "
    "el los las y del que una por con no su para al lo como más pero sus"
).split()

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"

CLASSES = ["lower", "upper", "letter", "digit", "space", "punctuation", "symbol", "other"]
_KINDS = {"Ll": 0, "Lu": 1, "Lt": 1, "L": 2, "M": 2, "N": 3, "Z": 4, "P": 5, "S": 6}

#: Words in a window that counts as repeated when found again.
WINDOW = 8


@cache
def character_classes() -> np.ndarray:
    """Class of each code point of the basic plane, then of all others."""

    def of(point: int) -> int:
        sign = chr(point)
        if sign in SYMBOLS:
            return 6
        if sign in SPACES:
            return 4
        kind = unicodedata.category(sign)
        return _KINDS.get(kind, _KINDS.get(kind[0], 7))

    return np.array([of(p) for p in range(1 << 16)] + [7], np.uint8)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - WINDOW + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(count, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges[:count] += again
    edges[WINDOW:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


STATS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "points", "found")]
    + [T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("classes", "common")]
)


def text_statistics(texts: list[str]) -> dict[str, list]:
    """The columns of ``STATS`` for each text."""
    table, places = character_classes(), {w: i for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
    out: dict[str, list] = {f.name: [] for f in STATS}
    for text in texts:
        words = text.encode().split()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        found = [places.get(w, len(places)) for w in text.lower().split()]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text) - sum(map(text.count, SPACES)))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(words))
        out["points"].append(len(text))
        out["found"].append(len(found))
        out["classes"].append(np.bincount(table[np.minimum(points, 1 << 16)], minlength=len(CLASSES)))
        out["common"].append(np.bincount(np.array(found, np.int64), minlength=len(places) + 1))
    return out


def divergence(counts: str, total: str) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of a histogram and ``all_`` of it.

    The totals are columns, not sums taken inside the lambda for every element.
    """

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def both(own: Column, usual: Column) -> Column:
        p, q = own / F.col(total), usual / F.col(f"all_{total}")
        return (part(p, q) + part(q, p)) / 2

    each = F.zip_with(counts, f"all_{counts}", both)
    return F.sqrt(F.greatest(F.aggregate(each, F.lit(0.0), lambda t, v: t + v), F.lit(0.0)))


def judge_quality(
    docs: DataFrame,
    least_words: int = 20,
    most_repeated: int = 30,
    judged_words: int = 40,
    word_judged_words: int = 100,
    reference_words: int = 1000,
    most_class_distance: float = 0.25,
    most_word_distance: float = 0.32,
) -> DataFrame:
    """Statistics and verdict for every text.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, class_distance, word_distance, kept).  ``base_failed``: fewer than
    ``least_words`` words, or over ``most_repeated`` percent of them in repeated
    windows.  The distances judge texts of at least ``judged_words`` words (for
    common words ``word_judged_words``) whose language has ``reference_words`` in
    all; elsewhere they are null.  A null text
    counts as empty; texts with a null language are one language; repeated rows
    stay; other columns are ignored.
    """
    stats = saved(map_texts(docs.select("doc_id", "lang", "text"), lambda: text_statistics, STATS, keep=["doc_id", "lang"]), "text-statistics")
    stats = stats.withColumn("lang", F.coalesce("lang", F.lit("")))

    def summed(name: str, size: int) -> Column:
        return F.array(*[F.sum(F.col(name)[i]).cast("double") for i in range(size)]).alias(f"all_{name}")

    usual = stats.groupBy("lang").agg(
        F.sum("points").alias("all_points"), F.sum("found").alias("all_found"), summed("classes", len(CLASSES)), summed("common", len(set(COMMON_WORDS)) + 1)
    )
    joined = stats.join(usual, "lang")
    n = F.col("n_words")
    known = F.col("all_found") >= reference_words
    failed = (n < least_words) | (100 * F.col("n_repeat_words") > most_repeated * n)
    far = (F.col("class_distance") > most_class_distance) | (F.col("word_distance") > most_word_distance)
    return (
        joined.withColumn("class_distance", F.when(known & (n >= judged_words), divergence("classes", "points")))
        .withColumn("word_distance", F.when(known & (n >= word_judged_words), divergence("common", "found")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~F.coalesce(far, F.lit(False)))
        .select("doc_id", *STATS.names[:5], "base_failed", "class_distance", "word_distance", "kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdicts of all documents."""
    return judge_quality(read(spark, folder, "documents"))
