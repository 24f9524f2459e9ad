"""Run the scheduled polls: fetch every page of a watchlist, read its fields, publish whole polls.

Where pages come from is the caller's choice.  A `Fetcher` takes a feed and gives a function from
(requests, attempt) to the answered requests with `texts`, the raw text of each of the feed's fields.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmill.feeds import Feed, feeds_from
from tickmill.functions.html_text import class_texts
from tickmill.operators.crawl import REQUEST, cleaned_fields, pack_polls, usable
from tickmill.plans.schedule_jobs import scheduled_requests
from tickmill.plans.table_jobs import work_dir
from tickmill.session import shared_dir, use_utc
from tickmill.sources.catalog import TableFolder
from tickmill.sources.pages import fetch_pages, http_fetch
from tickmill.sources.topics import publish_to_export

Fetcher = Callable[[Feed], Callable[[DataFrame, int], DataFrame]]
# A poll is tried this often, then given up.
ATTEMPTS = 2


def archive_fetcher(pages: DataFrame) -> Fetcher:
    """Answers requests from a crawl archive: its first fetch at the first attempt, and so on.

    After a request's last fetch that one answers again.  Pages are read where they are stored, so
    their bodies are never shuffled.
    """
    def of_feed(feed: Feed):
        selectors = F.array(*[F.lit(f.css_class) for f in feed.fields])
        read = (pages.where(F.col("url").startswith(feed.base_url))
                .select(*REQUEST, "fetched_at", "fetch_id",
                        class_texts(F.when(usable(), F.col("html")), selectors, scripts=False)
                        .alias("texts"))
                .dropDuplicates(["fetch_id"]))
        # A request has as many fetches as it was retried.
        answers = (read.groupBy(*REQUEST)
                   .agg(F.array_sort(F.collect_list(F.struct("fetched_at", "fetch_id", "texts")))
                        .alias("fetches")).checkpoint())

        def fetch(requests: DataFrame, attempt: int) -> DataFrame:
            turn = F.least(F.lit(attempt), F.size("fetches"))
            return (requests.join(answers, REQUEST)
                    .withColumn("texts", F.element_at("fetches", turn)["texts"]).drop("fetches"))

        return fetch

    return of_feed


def web_fetcher(get: Callable[[str], tuple] = http_fetch) -> Fetcher:
    """Answers requests from the web; `get` fetches one URL and gives up after a time limit."""
    def of_feed(feed: Feed):
        selectors = F.array(*[F.lit(f.css_class) for f in feed.fields])

        def fetch(requests: DataFrame, attempt: int) -> DataFrame:
            read = fetch_pages(requests, get).select(
                *requests.columns, class_texts(F.when(usable(), F.col("html")), selectors, scripts=False)
                .alias("texts"))
            # Written, so that no page is fetched twice.
            path = work_dir(requests.sparkSession, f"{feed.name}-answers")
            read.write.parquet(path)
            return requests.sparkSession.read.schema(read.schema).parquet(path)

        return fetch

    return of_feed


def scrape_polls(requests: DataFrame, feed: Feed,
                 fetch: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Records of the polls that succeed, with the attempt that did.

    `requests` has REQUEST, symbol, url and n_symbols.  A poll succeeds when each of its pages gives
    every field; otherwise it is tried again as a whole.
    """
    poll = ["list_id", "poll_ts"]
    valid = reduce(lambda a, b: a & b, [F.col(f.name).isNotNull() for f in feed.fields])
    done = []
    for attempt in range(1, ATTEMPTS + 1):
        read = fetch(requests, attempt).select(*REQUEST, "symbol", "n_symbols", *cleaned_fields(feed))
        named = read if feed.name_is_scraped else read.withColumn(feed.record_name_key, F.col("symbol"))
        # Written, so that what is published and what is tried again rest on the same answers.
        whole = (named.where(valid)
                 .withColumn("n_valid", F.count("*").over(Window.partitionBy(*poll)))
                 .where("n_valid = n_symbols")
                 .select(*REQUEST, F.lit(attempt).alias("attempt"), *feed.record_keys).checkpoint())
        done.append(whole)
        requests = requests.join(whole.select(*poll).distinct(), poll, "left_anti")
    return reduce(DataFrame.unionByName, done)


def live_scrape_to_topic(spark: SparkSession, tables: str, fetcher: Fetcher | None = None,
                         topics: str | None = None) -> DataFrame:
    """Run all scheduled polls and return the published records.

    Pages come from the crawl archive unless a `fetcher` is given (`web_fetcher()` for the web).  Each successful poll becomes one
    message of its feed's topic in the export `topics`; publishing again adds to it.
    """
    use_utc(spark)
    shared_dir(spark)
    folder = TableFolder(spark, tables)
    fetcher = fetcher or archive_fetcher(folder.read("quote_pages"))
    topics = topics or f"{work_dir(spark, 'live-scrape')}/topics"
    lists = folder.read("watchlists").select("list_id", "feed", F.size("symbols").alias("n_symbols"))
    requests = scheduled_requests(spark, tables).join(lists, "list_id")
    published = []
    for feed in feeds_from(spark, tables).values():
        records = scrape_polls(requests.where(F.col("feed") == feed.name).drop("feed"), feed,
                               fetcher(feed))
        publish_to_export(pack_polls(records, feed), topics, feed.topic)
        close = (F.col("previous_close") if "previous_close" in feed.number_fields
                 else F.lit(None).cast("double"))
        published.append(records.select(
            *["list_id", "poll_ts", "pos"], F.lit(feed.name).alias("feed"), "attempt",
            F.col(feed.record_name_key).alias("name"), "current_price", close.alias("previous_close")))
    return reduce(DataFrame.unionByName, published)
