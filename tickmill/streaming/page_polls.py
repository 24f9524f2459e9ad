"""Polls assembled from single pages, which arrive one by one, late, repeated and in any order.

The state holds, for every open poll, the first valid page of each watchlist position.  A poll's time is over
when the next poll is due.  Then the poll is decided once and for all: with a valid page for
every position it is published, otherwise it is given up, and its state is dropped.

Time is what the stream has seen (a watermark over the polls), not the clock of the machine, so a
replayed archive gives the same polls as the live pages did.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmill.feeds import Feed
from tickmill.functions.calendar import feed_session
from tickmill.operators.crawl import cleaned_fields, pack_polls, usable, with_field_texts
from tickmill.session import keyed_state
from tickmill.sources.price_tables import read_if_present
from tickmill.sources.topics import publish_batch_to_export, stream_parquet

POLL = ["list_id", "poll_ts"]
_PAGE = "pos int, fetched_at timestamp, fetch_id long, name string, numbers array<double>"
# Moments that move the stream's time on without a page, and the list they carry as keys can't be null.
_CLOCK = "at timestamp"
NO_LIST = -1


def valid_pages(pages: DataFrame, lists: DataFrame, feed: Feed) -> DataFrame:
    """Every fetch for a position of the feed's lists: name, numbers, whether valid, and its poll's end.

    Bodies are read where the pages are and dropped.  A page is valid if it was fetched before the next
    poll was due and gives every field.
    """
    of_feed = lists.where(F.col("feed") == feed.name).select("list_id", "symbols")
    usable_html = F.when(usable(), F.col("html"))
    read = with_field_texts(pages.withColumn("html", usable_html), {feed.name: feed}, scripts=False)
    due = F.col("poll_ts") + F.expr(f"INTERVAL {feed.poll_minutes} MINUTES")
    fields = read.select(*POLL, "pos", "fetched_at", "fetch_id", due.alias("due"), *cleaned_fields(feed))
    got = reduce(lambda a, b: a & b, [F.col(f.name).isNotNull() for f in feed.fields])
    name = (F.col(feed.record_name_key) if feed.name_is_scraped
            else F.get("symbols", F.col("pos")))
    return (fields.where(feed_session("poll_ts", feed)).join(F.broadcast(of_feed), "list_id")
            .where((F.col("pos") >= 0) & (F.col("pos") < F.size("symbols")))
            .select(*POLL, F.col("pos").cast("int").alias("pos"), "fetched_at", "fetch_id", "due",
                    (got & (F.col("fetched_at") < F.col("due"))).alias("valid"), name.alias("name"),
                    F.array(*feed.number_fields).alias("numbers")))


class PollAssembly:
    """Polls assembled from a stream of pages into `root`, by feed: messages, and polls given up.

    `lists` are the watchlists, one row each, of which there are few.  `lateness` is how long after newer
    pages a page may still arrive; until then polls stay open.  The checkpoint and the written
    tables under `root` belong together.
    """

    def __init__(self, spark: SparkSession, lists: DataFrame, feeds: dict[str, Feed], root: str,
                 lateness: str = "10 minutes"):
        self.spark, self.lists, self.feeds, self.root = spark, lists, feeds, root.rstrip("/")
        # Polls are dated by their end.  A poll that starts `lateness` after another's end decides the other.
        self.lateness = f"{lateness} {max([feed.poll_minutes for feed in feeds.values()], default=0)} minutes"
        self.topics = f"{self.root}/topics"

    def advance(self, until: dt.datetime) -> None:
        """Let the stream's time reach `until`, also when no page comes: polls due by then are decided."""
        delay = F.expr(f"INTERVAL {self.lateness}")
        (self.spark.range(1).select((F.lit(until).cast("timestamp") + delay).alias("at"))
         .write.mode("append").parquet(f"{self.root}/clock"))

    def start(self, pages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start or resume the assembly; `pages` streams rows of the crawl archive."""
        if read_if_present(self.spark, f"{self.root}/clock") is None:
            self.spark.createDataFrame([], _CLOCK).write.parquet(f"{self.root}/clock")
        clock = stream_parquet(self.spark, f"{self.root}/clock", self.spark.createDataFrame([], _CLOCK).schema)
        read = reduce(DataFrame.unionByName,
                      [valid_pages(pages, self.lists, feed) for feed in self.feeds.values()])
        timed = (read.unionByName(clock.select(F.lit(NO_LIST).cast("long").alias("list_id"),
                                               F.col("at").alias("poll_ts"), F.col("at").alias("due")),
                                  allowMissingColumns=True)
                 .withWatermark("due", self.lateness))
        page = F.when(F.col("valid"), F.struct("fetched_at", "fetch_id", "name", "numbers"))
        decided = timed.groupBy(*POLL, "pos", "due").agg(F.min(page).alias("page"))
        writer = (decided.writeStream.queryName("page-polls").outputMode("append")
                  .foreachBatch(lambda batch, batch_id: self._write(_whole_polls(batch), batch_id))
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        with keyed_state(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the decided polls, then publish the complete ones; a replay changes nothing."""
        path = f"{self.root}/polls/batch={batch_id}"
        batch.write.mode("append").parquet(path)
        records = self._records(self.spark.read.schema(batch.schema).parquet(path))
        for feed in self.feeds.values():
            own = records.where(F.col("feed") == feed.name)
            numbers = [F.col("numbers")[i].alias(k) for i, k in enumerate(feed.number_fields)]
            named = own.select(*POLL, "pos", "completed_at", F.col("name").alias(feed.record_name_key),
                               *numbers)
            publish_batch_to_export(pack_polls(named, feed, "completed_at"), self.topics, feed.topic,
                                    batch_id)

    def _decided(self, polls: DataFrame) -> DataFrame:
        """Decided polls with their list, its size and the positions without a valid page."""
        places = F.sequence(F.lit(0), F.size("symbols") - 1)
        return (polls.dropDuplicates(POLL).join(self.lists.select("list_id", "feed", "symbols"), "list_id")
                .withColumn("missing", F.array_except(places, F.col("pages.pos"))))

    def _records(self, polls: DataFrame) -> DataFrame:
        return (self._decided(polls).where(F.size("missing") == 0)
                .select(*POLL, "feed", F.array_max("pages.fetched_at").alias("completed_at"),
                        F.inline("pages")))

    def _stored(self) -> DataFrame:
        schema = f"list_id long, poll_ts timestamp, pages array<struct<{_fields(_PAGE)}>>"
        stored = read_if_present(self.spark, f"{self.root}/polls")
        return self.spark.createDataFrame([], schema) if stored is None else stored.drop("batch")

    def published(self) -> DataFrame:
        """One row per published record: POLL, feed, completed_at, pos, name and numbers."""
        return self._records(self._stored()).drop("fetched_at", "fetch_id")

    def given_up(self) -> DataFrame:
        """Polls that were given up, with the positions that lack a valid page."""
        return self._decided(self._stored()).where(F.size("missing") > 0).select(*POLL, "feed", "missing")


def _whole_polls(positions: DataFrame) -> DataFrame:
    """Decided polls with their taken pages, from one row per position; a poll holds one list at most."""
    page = F.when(F.col("page").isNotNull(), F.struct("pos", "page.*"))
    return (positions.where(F.col("list_id") != NO_LIST).groupBy(*POLL)
            .agg(F.sort_array(F.collect_list(page)).alias("pages")))


def _fields(ddl: str) -> str:
    return ", ".join(field.replace(" ", ":", 1) for field in ddl.split(", "))
