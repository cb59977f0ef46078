"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    # The sum runs over decimals, so it cannot overflow.
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a smaller one.

    ``edges`` are pairs (a, b) of numbers, in any direction and repetition;
    the result is (node, label).  A node that is missing from the result is
    its component's smallest.  The steps alternate until the edges are stars,
    which takes a logarithmic number of rounds; no list of links or labels
    leaves the executors.
    """
    clean = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(clean.distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = saved(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
