"""When stocks really traded, told from their price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmill.operators.sequence import previous_in_order
from tickmill.session import shared_dir, use_utc
from tickmill.sources.catalog import TableFolder


def stock_trading_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Per stock and UTC day: quotes, price changes, the first and last of them, and the longest pause.

    A holiday has quotes but no changes; a poll schedule at the wrong hours shows as a late first or an
    early last change.  A time that was stored twice counts with its last price.
    """
    use_utc(spark)
    shared_dir(spark)
    series = (TableFolder(spark, tables).read("stock_records")
              .where(F.col("stock").isNotNull() & F.col("price").isNotNull())
              .groupBy("stock", "date").agg(F.max_by("price", "id").alias("price")))
    day = F.to_date("date")
    # Prices are compared day by day, and days are linked through one row each.
    linked = previous_in_order(series, ["stock"], ["date"], F.datediff(day, F.lit("1970-01-01")), ["price"])
    changed = F.coalesce(F.col("price") != F.col("prev_price"), F.lit(False))
    marked = linked.select("stock", "date", day.alias("day"), F.when(changed, F.col("date")).alias("change"))
    earlier = F.max("change").over(Window.partitionBy("stock", "day").orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1))

    def micros(at):
        return F.unix_micros(at.cast("timestamp"))

    pause = (micros(F.col("change")) - micros(earlier)) / 60e6
    return (marked.withColumn("pause", pause).groupBy("stock", "day")
            .agg(F.count("*").alias("quotes"), F.count("change").alias("changes"),
                 F.min("change").alias("first_change"), F.max("change").alias("last_change"),
                 F.max("pause").alias("longest_pause")))
