"""Neighbours and running maxima along an ordered series, split into blocks.

A plain `Window.partitionBy(key).orderBy(t)` sends every row of a key to one task; one hot
instrument or one busy topic partition would then run alone.  These helpers partition the window
by (key, block), where the block is a coarse function of the ordering (a day, or an offset
range).  Each block's boundary row goes into a small table with one row per block, which is
scanned per key to link a block to its neighbours, and is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = "_blk"


def _with_block(df: DataFrame, block: Column) -> DataFrame:
    return df.withColumn(BLOCK, block)


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], block: Column,
                      carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add `prefix + c` holding column c of the row just before each row, per key, in `order`.

    `block` must not decrease along `order` within a key.  The first row of a key gets nulls.
    """
    return _neighbour(df, keys, order, block, carry, prefix, before=True)


def next_in_order(df: DataFrame, keys: list[str], order: list[str], block: Column,
                  carry: list[str], prefix: str = "next_") -> DataFrame:
    """Add `prefix + c` holding column c of the row just after each row, per key, in `order`."""
    return _neighbour(df, keys, order, block, carry, prefix, before=False)


def _neighbour(df, keys, order, block, carry, prefix, before):
    blocked = _with_block(df, block)
    in_block = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    desc_order = [F.col(c).desc() for c in order]
    edge_rank = Window.partitionBy(*keys, BLOCK).orderBy(*(order if before else desc_order))
    shift = F.lag if before else F.lead
    rows = blocked.select(
        "*", F.row_number().over(edge_rank).alias("_edge"),
        *[shift(c).over(in_block).alias(f"_nb_{c}") for c in carry])
    # One row per block: its last row (seen from the next block) or its first row.
    boundary_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                               *[F.col(c).alias(f"_c{j}") for j, c in enumerate(carry)])
    pick = F.max if before else F.min
    ends = (blocked.groupBy(*keys, BLOCK).agg(pick(boundary_struct).alias("_end")))
    by_block = Window.partitionBy(*keys).orderBy(BLOCK)
    linked = ends.select(*keys, BLOCK, shift("_end").over(by_block).alias("_adj"))
    joined = rows.join(linked, [*keys, BLOCK], "left")
    out = [F.when(F.col("_edge") == 1, F.col(f"_adj._c{j}")).otherwise(F.col(f"_nb_{c}"))
           .alias(prefix + c) for j, c in enumerate(carry)]
    return joined.select(*df.columns, *out)


def running_max_before(df: DataFrame, keys: list[str], order: str, block: Column, value: str,
                       name: str) -> DataFrame:
    """Add `name` = greatest `value` among rows with a lower `order` within the key (null if none)."""
    blocked = _with_block(df, block)
    before_in_block = (Window.partitionBy(*keys, BLOCK).orderBy(order)
                       .rowsBetween(Window.unboundedPreceding, -1))
    rows = blocked.withColumn("_in_blk", F.max(value).over(before_in_block))
    block_max = blocked.groupBy(*keys, BLOCK).agg(F.max(value).alias("_blk_max"))
    earlier = (Window.partitionBy(*keys).orderBy(BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    prior_blocks = block_max.select(*keys, BLOCK, F.max("_blk_max").over(earlier).alias("_prior"))
    return (rows.join(prior_blocks, [*keys, BLOCK], "left")
            .withColumn(name, F.greatest("_in_blk", "_prior"))
            .drop("_in_blk", "_prior", BLOCK))


def running_sum(df: DataFrame, keys: list[str], order: list[str], block: Column, value: str,
                name: str) -> DataFrame:
    """Add `name` = sum of `value` over rows up to and including this one, per key, in `order`."""
    blocked = _with_block(df, block)
    upto = (Window.partitionBy(*keys, BLOCK).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = blocked.withColumn("_in_blk", F.sum(value).over(upto))
    totals = blocked.groupBy(*keys, BLOCK).agg(F.sum(value).alias("_blk_sum"))
    earlier = (Window.partitionBy(*keys).orderBy(BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    prior = totals.select(*keys, BLOCK,
                          F.coalesce(F.sum("_blk_sum").over(earlier), F.lit(0)).alias("_prior"))
    return (rows.join(prior, [*keys, BLOCK], "left")
            .withColumn(name, F.col("_in_blk") + F.col("_prior"))
            .drop("_in_blk", "_prior", BLOCK))
