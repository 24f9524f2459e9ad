"""Dense, reproducible row numbers without gathering rows into one partition.

Rows are cut into blocks by a coarse key that is a prefix of the ordering (for messages, the
topic partition and `offset div BLOCK`).  Only counts are added up in order, per block inside the
first key and then over the first keys, to get each block's starting number; rows are then numbered
inside their own block.  Every block holds a bounded number of messages, so a hot instrument or a large
topic never lands in one task, and the numbers depend only on the data, so a replayed batch
gets the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Messages per numbering block.
MESSAGE_BLOCK = 4096


def dense_numbering(df: DataFrame, block_cols: list[Column], order_cols: list[str],
                    start: Column | int = 0, name: str = "seq") -> DataFrame:
    """Add `name` = start + 1, 2, ... in (block_cols, order_cols) order, with no gaps.

    `block_cols` must be a coarse prefix of the ordering: every row of an earlier block comes
    before every row of a later one.
    """
    keys = [f"_blk{i}" for i in range(len(block_cols))]
    blocked = df.select("*", *[c.alias(k) for c, k in zip(block_cols, keys)])
    counts = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_blk_rows"))
    # Blocks are ordered inside their first key; only one row per first key is ordered as a whole.
    so_far = (Window.unboundedPreceding, Window.currentRow)
    inside = Window.partitionBy(keys[0]).orderBy(*keys).rowsBetween(*so_far)
    whole = Window.orderBy(keys[0]).rowsBetween(*so_far)
    firsts = (counts.groupBy(keys[0]).agg(F.sum("_blk_rows").alias("_n"))
              .select(F.col(keys[0]).alias("_first"), (F.sum("_n").over(whole) - F.col("_n"))
                      .alias("_before")))
    starts = (counts.join(firsts, F.col(keys[0]).eqNullSafe(F.col("_first")))
              .select(*keys, (F.col("_before") + F.sum("_blk_rows").over(inside)
                              - F.col("_blk_rows")).alias("_blk_start")))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    # Else Spark may broadcast the rows to the one task that orders the first keys.  Numbers pack so tightly
    # that partitions merged by their packed size would each sort most of a table.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (blocked.repartition(parts, *keys).join(starts.hint("merge"), keys)
            .withColumn(name, (start_col + F.col("_blk_start") + F.row_number().over(within))
                        .cast("long"))
            .drop(*keys, "_blk_start"))


def assign_serial_ids(rows: DataFrame, base_id: Column | int, partition_col: str = "partition",
                      offset_col: str = "offset", pos_col: str = "pos",
                      block: int = MESSAGE_BLOCK, name: str = "id") -> DataFrame:
    """Serial ids base_id + 1, 2, ... in (partition, offset, pos) order.

    Ids are unique and dense, increase with offset and then position within a partition, and a
    rerun over the same rows gives the same ids.
    """
    return dense_numbering(
        rows, [F.col(partition_col), F.floor(F.col(offset_col) / block)],
        [offset_col, pos_col], start=base_id, name=name)
