"""Sets of message offsets as ranges: they grow with the gaps and not with the messages.

Ranges never cross a block of BLOCK numbers.  So a message is looked up among the ranges of its own block,
and a topic partition of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets whose ranges are kept and looked up together.
BLOCK = 1 << 20


def block_of(at: Column | str) -> Column:
    return F.floor((F.col(at) if isinstance(at, str) else at) / BLOCK)


def merged_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """`keys`, first and last of the fewest ranges that cover the same numbers.

    Ranges may repeat, overlap and come in any order; a single number is a range with equal ends.
    """
    in_order = Window.partitionBy(*keys, "block").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (ranges.select(*keys, "first", "last", block_of("first").alias("block"))
            .withColumn("new", new)
            .withColumn("nth", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "block", "nth").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(*keys, "first", "last"))


def outside_ranges(rows: DataFrame, ranges: DataFrame, keys: dict[str, str], at: str) -> DataFrame:
    """Rows whose number `at` lies in no range; `keys` maps columns of `rows` to those of `ranges`."""
    same = [rows[own].eqNullSafe(ranges[other]) for own, other in keys.items()]
    near = block_of(rows[at]) == block_of(ranges["first"])
    within = rows[at].between(ranges["first"], ranges["last"])
    return rows.join(ranges, [*same, near, within], "left_anti")
