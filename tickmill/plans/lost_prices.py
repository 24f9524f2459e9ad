"""Read prices from pages on which the feed's selector finds nothing any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.feeds import feeds_from
from tickmill.functions.numbers import clean_field
from tickmill.functions.page_places import read_places
from tickmill.operators.crawl import feed_of_url, usable
from tickmill.plans.selector_recovery import _per_feed
from tickmill.session import shared_dir, use_utc
from tickmill.sources.catalog import TableFolder


def mark_weights(counts: DataFrame) -> DataFrame:
    """feed, mark and weight: how much a mark speaks for a price, as a logarithm of odds.

    The mark `all` has the odds of any number to be the price.
    """
    totals = counts.where("mark = 'all'").select(
        "feed", F.col("prices").alias("all_prices"), F.col("others").alias("all_others"))
    odds = (F.col("prices") + 0.5) / (F.col("others") + 0.5)
    overall = (F.col("all_prices") + 0.5) / (F.col("all_others") + 0.5)
    return counts.join(totals, "feed").select(
        "feed", "mark", F.log(F.when(F.col("mark") == "all", odds).otherwise(odds / overall)).alias("weight"))


def lost_page_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The price on every page whose layout changed: its text and number, or nulls if none is shown.

    Readable pages teach where a price stands, against all other numbers: under which tags, at which place
    and after which text.  The number whose marks speak most for a price is taken, if more speaks for it
    than against.  Class names play no part, so renaming them again changes nothing.
    """
    use_utc(spark)
    shared_dir(spark)
    feeds = feeds_from(spark, tables)
    pages = (TableFolder(spark, tables).read("quote_pages").where(usable())
             .select("fetch_id", "html", feed_of_url(F.col("url"), feeds).alias("feed"))
             .where(F.col("feed").isNotNull())
             .withColumn("selector", _per_feed(feeds, lambda f: F.lit(f.css_class))))
    # Every page is read once, for its marks or its numbers.
    read = pages.mapInPandas(read_places, "fetch_id long, feed string, nth int, text string, marks array<string>, "
                                          "mark string, prices long, others long").checkpoint()
    counts = (read.where(F.col("mark").isNotNull()).groupBy("feed", "mark")
              .agg(F.sum("prices").alias("prices"), F.sum("others").alias("others")))
    lost = (read.where(F.col("mark").isNull()).select("fetch_id", "feed", "nth", "text", "marks")
            .dropDuplicates(["fetch_id", "nth"]).checkpoint())
    price = _per_feed(feeds, lambda f: clean_field("text", f.cleaner))
    marks = lost.withColumn("price", price).where(F.col("price").isNotNull()).select(
        "fetch_id", "feed", "nth", "text", "price",
        F.explode(F.concat(F.array(F.lit("all")), "marks")).alias("mark"))
    scored = (marks.join(mark_weights(counts.checkpoint()), ["feed", "mark"], "left")
              .groupBy("fetch_id", "nth", "text", "price").agg(F.sum("weight").alias("score"))
              .where(F.col("score") > 0).groupBy("fetch_id")
              .agg(F.max_by(F.struct("text", "price"), F.struct("score", -F.col("nth"))).alias("best")))
    return (lost.select("fetch_id", "feed").distinct().join(scored, "fetch_id", "left")
            .select("fetch_id", "feed", F.col("best.text").alias("price_text"), F.col("best.price").alias("price")))
