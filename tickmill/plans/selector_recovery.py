"""Find a feed's price again after the page layout changed.

Pages on which the feed's price selector matches nothing are compared with the last price known for
the same URL: classes whose text reads as nearly that price are where the price may stand now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmill.feeds import PRICE_FIELD, Feed, feeds_from
from tickmill.functions.html_text import class_text_or_numbers
from tickmill.functions.numbers import clean_field
from tickmill.operators.crawl import feed_of_url, usable
from tickmill.session import shared_dir, use_utc
from tickmill.sources.catalog import TableFolder

# A text is taken for the price if it differs from the known price by at most this share of it.
TOLERANCE = 0.005


def _per_feed(feeds: dict[str, Feed], value) -> Column:
    """`value(price field)` of the row's feed."""
    return F.coalesce(*[F.when(F.col("feed") == f.name,
                               value(next(x for x in f.fields if x.name == PRICE_FIELD)))
                        for f in feeds.values()])


def with_nearest_price(pages: DataFrame) -> DataFrame:
    """Lost pages with `known`, the price of the same URL nearest in time (ties: lowest fetch_id).

    `pages` has url, fetch_id, fetched_at, lost and price.  Each URL is walked day by day, and days
    are linked through one row each, so a URL that holds most pages is spread over many tasks.
    """
    at = F.unix_micros("fetched_at")
    has = F.col("price").isNotNull()
    rows = pages.select(
        "*", at.alias("at"), F.to_date("fetched_at").alias("day"),
        F.when(has, F.struct(at.alias("t"), (-F.col("fetch_id")).alias("f"), "price")).alias("low"),
        F.when(has, F.struct(at.alias("t"), F.col("fetch_id").alias("f"), "price")).alias("high"))
    # Later rows are walked backwards: a frame that grows costs a step per row, one that shrinks a pass.
    so_far = (Window.unboundedPreceding, Window.currentRow)
    day, days = Window.partitionBy("url", "day"), Window.partitionBy("url")
    before_it = (Window.unboundedPreceding, -1)
    others = (rows.groupBy("url", "day").agg(F.max("low").alias("low"), F.min("high").alias("high"))
              .select("url", "day",
                      F.max("low").over(days.orderBy("day").rowsBetween(*before_it)).alias("prior"),
                      F.min("high").over(days.orderBy(F.desc("day")).rowsBetween(*before_it)).alias("later")))
    near = (rows.withColumn("before", F.max("low").over(day.orderBy("at").rangeBetween(*so_far)))
            .withColumn("after", F.min("high").over(day.orderBy(F.desc("at")).rangeBetween(*so_far)))
            .where("lost").join(others, ["url", "day"])
            .withColumn("before", F.coalesce("before", "prior"))
            .withColumn("after", F.coalesce("after", "later")))

    def candidate(side: str, distance: Column, fetch_id: Column) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(
            distance.alias("distance"), fetch_id.alias("fetch_id"), F.col(side)["price"].alias("price")))

    before, after = F.col("before"), F.col("after")
    nearest = F.least(candidate("before", F.col("at") - before["t"], -before["f"]),
                      candidate("after", after["t"] - F.col("at"), after["f"]))
    return near.select(*pages.columns, nearest["price"].alias("known"))


def selector_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed and class: on how many pages without a price its text is nearly the known price."""
    use_utc(spark)
    shared_dir(spark)
    feeds = feeds_from(spark, tables)
    read = class_text_or_numbers(F.col("html"), _per_feed(feeds, lambda f: F.lit(f.css_class)))
    pages = (TableFolder(spark, tables).read("quote_pages").where(usable())
             .select("fetch_id", "url", "fetched_at", "html",
                     feed_of_url(F.col("url"), feeds).alias("feed"))
             # Only lost pages are read for all their classes; page bodies end here.
             .where(F.col("feed").isNotNull()).withColumn("read", read)
             .select("fetch_id", "url", "fetched_at", "feed", "read.*")
             .select("fetch_id", "url", "fetched_at", "feed", "numbers",
                     F.col("text").isNull().alias("lost"),
                     _per_feed(feeds, lambda f: clean_field("text", f.cleaner)).alias("price")))
    # Maps can't be compared, so the copies of a fetch are reduced by any of their values.
    once = pages.groupBy("fetch_id").agg(*[F.any_value(c).alias(c) for c in pages.columns[1:]])
    lost = with_nearest_price(once.checkpoint()).where(F.col("known").isNotNull()).checkpoint()
    number = _per_feed(feeds, lambda f: clean_field("number", f.cleaner))
    hits = (lost.select("feed", "known", F.explode("numbers").alias("css_class", "number"))
            .where(F.abs(number - F.col("known")) <= TOLERANCE * F.abs("known"))
            .groupBy("feed", "css_class").agg(F.count("*").alias("hits")))
    return (hits.join(lost.groupBy("feed").agg(F.count("*").alias("lost_pages")), "feed")
            .select("feed", "css_class", "hits", "lost_pages"))
