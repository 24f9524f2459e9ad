"""Recover records from poll messages whose payload was cut off."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.feeds import Feed, feeds_from
from tickmill.functions.cut_json import repaired_arrays
from tickmill.functions.json_messages import payload_text, split_elements
from tickmill.operators.ingest import conform_to_table, ingest
from tickmill.operators.loading import ORDER_COLUMNS
from tickmill.operators.offset_ranges import outside_ranges
from tickmill.plans.table_jobs import for_each_feed, price_tables, work_dir
from tickmill.session import use_utc
from tickmill.sources.catalog import TableFolder
from tickmill.sources.topics import read_topic_export


def cut_messages(envelopes: DataFrame) -> DataFrame:
    """Messages cut off in the middle of their array, with only the complete elements as their value."""
    text = payload_text("value")
    # Whole messages never leave the JVM.
    broken = envelopes.where(F.col("value").isNotNull() & split_elements(text).isNull())
    return broken.withColumn("value", repaired_arrays(text).cast("binary")).where("value is not null")


def cut_message_recovery(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """One row per complete element of every cut message, read by the feed's rules.

    Those with a name and a finite price are appended to the feed's price table in `root` under new ids.
    The table remembers which cut messages it has, so running again adds nothing.
    """
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    targets = price_tables(spark, tables, root or work_dir(spark, "cut-messages"), feeds)
    messages = read_topic_export(spark, TableFolder(spark, tables).path("topic_messages"))
    segment = f"cut-{uuid.uuid4().hex[:12]}"

    def recover(name: str, feed: Feed) -> DataFrame:
        table = targets[name]
        table.ensure()
        # Few messages are cut.  Stored, so that what is loaded and what is returned are the same rows.
        rows = ingest(cut_messages(messages.where(F.col("topic") == feed.topic)), feed,
                      keep=("topic", "partition", "offset")).checkpoint()
        price = F.col("price")
        good = rows.where(F.col(feed.name_field).isNotNull() & ~F.isnan(price)
                          & (F.abs(price) != float("inf")))
        source = f"cut:{feed.topic}"
        known = table.loaded().where(F.col("source") == source)
        fresh = outside_ranges(good, known, {"partition": "part"}, "offset")
        table.append(conform_to_table(fresh, feed, extra=ORDER_COLUMNS), segment, lambda staged: staged.select(
            F.lit(source).alias("source"), F.col("partition").alias("part"),
            F.col("offset").alias("seq")).distinct())
        close = F.col("previous_close") if "previous_close" in feed.value_columns else F.lit(None)
        return rows.select("topic", "partition", "offset", "pos", F.lit(name).alias("feed"),
                           F.col(feed.name_field).alias("name"), "price",
                           close.cast("double").alias("previous_close"), "date")

    return for_each_feed(spark, feeds, recover)
