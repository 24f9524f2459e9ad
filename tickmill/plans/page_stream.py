"""Publish polls from a stream of fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.feeds import feeds_from
from tickmill.plans.table_jobs import work_dir
from tickmill.session import use_utc
from tickmill.sources.catalog import TableFolder
from tickmill.sources.topics import stream_parquet
from tickmill.streaming.page_polls import PollAssembly
from tickmill.streaming.table_stream import await_all


def page_stream_to_topic(spark: SparkSession, tables: str, root: str | None = None,
                         lateness: str = "60 days") -> DataFrame:
    """Stream the crawl archive page by page and return the records of the polls it completes.

    Messages go to `<root>/topics`, and running again with the same `root` goes on where it stopped.
    An archive isn't in order of time, so polls stay open until all of it is read; a live stream
    decides them `lateness` after they end.
    """
    use_utc(spark)
    folder = TableFolder(spark, tables)
    archive = folder.read("quote_pages")
    feeds = feeds_from(spark, tables)
    polls = PollAssembly(spark, folder.read("watchlists"), feeds, root or work_dir(spark, "page-polls"),
                         lateness)
    pages = stream_parquet(spark, folder.path("quote_pages"), archive.schema)
    await_all(spark, [polls.start(pages, {"availableNow": True})])
    last = archive.agg(F.max("poll_ts") + F.expr("INTERVAL 1 DAY")).first()[0]
    if last is not None:
        polls.advance(last)
        await_all(spark, [polls.start(pages, {"availableNow": True})])
    return polls.published().select(
        "list_id", "poll_ts", "pos", "feed", "name", F.col("numbers")[0].alias("current_price"),
        F.get("numbers", F.lit(1)).alias("previous_close"), "completed_at")
