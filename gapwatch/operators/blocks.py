"""Ordered scans over scenes of any size.

Every monitor quantity is a running fold over a scene in seq order.  Putting
a whole scene in one window partition would make one task read the largest
scene, so each scene is cut into blocks of consecutive seq values.  Windows
run inside a block; what a block needs from all earlier blocks is folded from
one small summary row per block and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "block"


def block_of(seq: str, span: int) -> Column:
    """Block number of a seq value: floor(seq / span), exact for any bigint."""
    return F.expr(f"({seq} - pmod({seq}, {int(span)})) div {int(span)}")


def with_blocks(df: DataFrame, keys, span: int) -> DataFrame:
    """Add the block column and hash-partition rows by (keys, block).

    Rows without a group key or seq cannot be placed in order and are left
    out; the filter reaches the scan.  This is the one shuffle of the pose
    rows: later windows, dedup and joins on (keys, block) reuse its
    partitioning, and every branch of a plan starts from the same exchange.
    """
    placed = F.col("seq").isNotNull()
    for k in keys:
        placed = placed & F.col(k).isNotNull()
    return df.where(placed).withColumn(BLOCK, block_of("seq", span)).repartition(*keys, BLOCK)


def in_block(keys) -> Window:
    """Rows of one block of one group, in seq order."""
    return Window.partitionBy(*keys, BLOCK).orderBy("seq")


def before(keys) -> Window:
    """Earlier rows of the same block."""
    return in_block(keys).rowsBetween(Window.unboundedPreceding, -1)


def earlier_blocks(keys) -> Window:
    """Earlier blocks of the same group, over a table of block summaries."""
    return Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)


def drop_copies(df: DataFrame, keys) -> DataFrame:
    """Keep one row per (keys, seq).  Copies are identical, so any one will do.

    Runs as a window on the existing partitioning and shares its sort with
    the block windows that follow.
    """
    w = Window.partitionBy(*keys, BLOCK, "seq").orderBy("seq")
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def with_previous(df: DataFrame, keys, exprs: dict[str, Column]) -> DataFrame:
    """For every row, the last non-null value of each expression among the
    earlier rows (lower seq) of its group, across all blocks; null if none.

    Rows must already carry ``block`` and be free of copies.
    """
    keys = list(keys)
    names = list(exprs)
    base = df.columns
    df = df.select("*", *[exprs[n].alias(f"_v_{n}") for n in names])

    summary = df.groupBy(*keys, BLOCK).agg(
        *[
            F.max(
                F.when(
                    F.col(f"_v_{n}").isNotNull(),
                    F.struct(F.col("seq").alias("s"), F.col(f"_v_{n}").alias("v")),
                )
            ).alias(f"_b_{n}")
            for n in names
        ]
    )
    wb = earlier_blocks(keys)
    carry = summary.select(
        *keys, BLOCK, *[F.last(F.col(f"_b_{n}.v"), ignorenulls=True).over(wb).alias(f"_c_{n}") for n in names]
    )

    prev = before(keys)
    local = df.select(*base, *[F.last(f"_v_{n}", ignorenulls=True).over(prev).alias(f"_l_{n}") for n in names])
    joined = local.join(carry, [*keys, BLOCK], "left")
    return joined.select(*base, *[F.coalesce(f"_l_{n}", f"_c_{n}").alias(n) for n in names])


def running_total(df: DataFrame, keys, exprs: dict[str, Column]) -> DataFrame:
    """For every row, the sum of each expression over its group up to and
    including the row (by seq), across all blocks.

    Rows must already carry ``block`` and be free of copies.
    """
    keys = list(keys)
    summary = df.groupBy(*keys, BLOCK).agg(*[F.sum(e).alias(f"_b_{n}") for n, e in exprs.items()])
    wb = earlier_blocks(keys)
    carry = summary.select(*keys, BLOCK, *[F.sum(f"_b_{n}").over(wb).alias(f"_c_{n}") for n in exprs])
    upto = in_block(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select("*", *[F.sum(e).over(upto).alias(f"_l_{n}") for n, e in exprs.items()])
    total = [(F.col(f"_l_{n}") + F.coalesce(f"_c_{n}", F.lit(0))).alias(n) for n in exprs]
    return local.join(carry, [*keys, BLOCK], "left").select(*df.columns, *total)
