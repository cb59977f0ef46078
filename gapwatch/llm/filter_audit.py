"""What each filter of a cleaning chain removes, in every order of the chain.

A row that fails several filters is removed by whichever runs first, so the
count of one run says little about a filter.  The filters that a row fails
form a small set, and how often each set occurs tells everything: a group of
filters (a coalition) removes the rows whose set it meets.  Any step of any
order is the difference of two coalitions.

A filter's fair share, its removals averaged over all orders, follows from the
potential of Hart and Mas-Colell: the potentials of a coalition and of those
with one filter less differ, in sum, by what the coalition removes.  The share
is the potential of all filters minus that without the filter, so no order is
ever replayed.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.tables import read, saved

#: White space between words.
SPACE = " \t\n\x0b\x0c\r"


def coalition_sums(sets: np.ndarray, weights: np.ndarray, filters: int) -> list[int]:
    """For every coalition, a bit mask, the weight of the sets that it meets."""
    return [int(weights[(sets & coalition) != 0].sum()) for coalition in range(1 << filters)]


def potentials(removed: list[int], filters: int) -> list[int]:
    """Potential of every coalition, times the number of orders: whole numbers."""
    orders = factorial(filters)
    out = [0] * len(removed)
    for coalition in range(1, len(removed)):
        members = [1 << i for i in range(filters) if coalition >> i & 1]
        out[coalition] = (orders * removed[coalition] + sum(out[coalition ^ m] for m in members)) // len(members)
    return out


def order_steps(counts: pd.DataFrame, filters: list[str], losses: list[str]) -> pd.DataFrame:
    """Every step of every order, from one part's counts of failed sets."""
    sets = counts["failed"].to_numpy()
    removed, *lost = (coalition_sums(sets, counts[c].to_numpy(), len(filters)) for c in ["rows", *losses])
    potential, total = potentials(removed, len(filters)), int(counts["rows"].sum())
    everything = len(removed) - 1
    steps = []
    for order in permutations(range(len(filters))):
        name, done = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            before, done = done, done | 1 << i
            others = everything ^ 1 << i
            here = removed[done] - removed[before]
            steps.append(
                (
                    name, step, total - removed[done], here, removed[1 << i] - here,
                    removed[everything] - removed[others],
                    *(game[done] - game[before] for game in lost),
                    potential[everything] - potential[others],
                )
            )
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in losses)]
    return pd.DataFrame(steps, columns=[*names, "shapley"])


def audit_orders(rows: DataFrame, filters: list[str], losses: list[str], part: str = "part") -> DataFrame:
    """Every step of every order of the filters, for each value of ``part``.

    ``filters`` names boolean columns of ``rows``, true where a row fails, by one
    letter each; ``losses`` names boolean columns of rows whose loss is counted
    apart.  Null counts as false, and a null part as an empty one.  Repeated rows
    count each time; no rows give no steps.

    The result has part, filter_order, step (from 1) and, for the filter of that
    step, the rows ``kept`` after it, ``removed`` by it, ``redundant`` (failing it
    but gone before), ``unique_fails`` (failing no other), ``<loss>_lost`` and
    ``shapley`` (its removals summed over all orders).

    Only counts leave the rows: at most one for each part and set of filters.
    """
    failed = sum((F.coalesce(F.col(f"`{f}`"), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    counts = rows.groupBy(F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("rows"), *[F.count_if(F.col(f"`{c}`")).alias(c) for c in losses]
    )
    longs = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in losses), "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in longs)

    def steps(group: pd.DataFrame) -> pd.DataFrame:
        out = order_steps(group, filters, losses)
        out.insert(0, "part", group["part"].iloc[0])
        return out

    return counts.groupBy("part").applyInPandas(steps, schema)


def text_failures(text) -> dict:
    """Which of the text filters a text fails: A short, B repetitive, C loud
    (capital letters), D symbols."""
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    n_words = F.when(trimmed == "", 0).otherwise(F.size(words))
    return {
        "A": n_words < 50,
        "B": (n_words > 0) & (100 * F.size(F.array_distinct(words)) < 65 * n_words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_copies(rows: DataFrame, name: str) -> DataFrame:
    """Mark rows whose ``digest`` a row with a smaller doc_id has too.

    The smallest ids come from a partial aggregation, and meet their rows by
    digest and id, so that a text with any number of copies is spread out.
    Rows without an id are never marked.
    """
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    marked = rows.join(first, ["digest", "doc_id"], "left")
    return marked.withColumn(name, F.col("_first").isNull() & F.col("doc_id").isNotNull()).drop("_first")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five document filters for each source: A to D of
    ``text_failures``, and E, a text that a smaller doc_id has too.

    Documents labelled good or toxic are counted apart where they are lost.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", F.col("source").alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        *[failed.alias(name) for name, failed in text_failures(text).items()],
    )
    # Small rows, written once, so that the texts are read once.
    rows = with_copies(saved(docs, "filter-failures"), "E")
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return audit_orders(rows.join(labels, "doc_id", "left"), list("ABCDE"), ["good", "toxic"])
