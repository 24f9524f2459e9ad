"""Jobs over watchlists and calendars: page requests, the poll grid and session filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmill.feeds import Feed, feeds_from
from tickmill.functions.calendar import (MICROS_PER_MINUTE, ceil_to_minutes, feed_session,
                                         floor_to_minutes, in_session)
from tickmill.session import use_utc
from tickmill.sources.catalog import TableFolder

# The span the archive covers: four weeks from Monday 2026-02-02 00:00 UTC, end exclusive.
SPAN_START = dt.datetime(2026, 2, 2)
SPAN_END = dt.datetime(2026, 3, 2)
# The stock session when no feed configuration says otherwise: Monday to Friday, 14:00-21:59 UTC.
STOCK_SESSION = dict(weekdays=(1, 2, 3, 4, 5), first_hour=14, last_hour=21)


def _ts(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def poll_ticks(lists: DataFrame, feed: Feed, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Adds `poll_ts`: the feed's scheduled ticks while each list is active, within [start, end)."""
    step = feed.poll_minutes * MICROS_PER_MINUTE
    lo = F.greatest(F.col("created_at"), _ts(start))
    hi = F.least(F.coalesce(F.col("retired_at"), _ts(end)), _ts(end))
    first = F.unix_micros(ceil_to_minutes(lo, feed.poll_minutes))
    last = F.unix_micros(hi) - 1
    ticks = F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))
    out = lists.withColumn("poll_ts", F.explode(ticks)) \
        .withColumn("poll_ts", F.timestamp_micros("poll_ts"))
    if feed.in_session_hours():
        out = out.where(feed_session("poll_ts", feed))
    return out


def poll_grid_of(lists: DataFrame, feeds: dict[str, Feed], start: dt.datetime = SPAN_START,
                 end: dt.datetime = SPAN_END) -> DataFrame:
    """Every scheduled poll of every watchlist: list_id, feed, poll_ts."""
    out = None
    for feed in feeds.values():
        part = poll_ticks(lists.where(F.col("feed") == feed.name)
                          .select("list_id", "feed", "created_at", "retired_at"),
                          feed, start, end).select("list_id", "feed", "poll_ts")
        out = part if out is None else out.unionByName(part)
    return out


def poll_grid(spark: SparkSession, tables: str, start: dt.datetime = SPAN_START,
              end: dt.datetime = SPAN_END) -> DataFrame:
    """Every scheduled poll of every watchlist over [start, end) by its feed's calendar."""
    use_utc(spark)
    folder = TableFolder(spark, tables)
    return poll_grid_of(folder.read("watchlists"), feeds_from(spark, tables), start, end)


def _with_urls(lists: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    base = None
    for feed in feeds.values():
        cond = F.col("feed") == feed.name
        base = F.when(cond, F.lit(feed.base_url)) if base is None else \
            base.when(cond, F.lit(feed.base_url))
    return (lists.select("*", F.posexplode("symbols").alias("pos", "symbol"))
            .withColumn("url", F.concat(base, F.col("symbol"))))


def watchlist_urls(spark: SparkSession, tables: str) -> DataFrame:
    """One page request per watchlist position, in list order: base URL plus the symbol, unescaped."""
    folder = TableFolder(spark, tables)
    lists = folder.read("watchlists").select("list_id", "feed", "symbols")
    return _with_urls(lists, feeds_from(spark, tables)).select(
        "list_id", "feed", "pos", "symbol", "url")


def scheduled_requests(spark: SparkSession, tables: str, start: dt.datetime = SPAN_START,
                       end: dt.datetime = SPAN_END) -> DataFrame:
    """Every page request the scrapers should make: one per watchlist position and scheduled tick."""
    use_utc(spark)
    folder = TableFolder(spark, tables)
    feeds = feeds_from(spark, tables)
    lists = folder.read("watchlists")
    out = None
    for feed in feeds.values():
        ticks = poll_ticks(lists.where(F.col("feed") == feed.name)
                           .select("list_id", "feed", "symbols", "created_at", "retired_at"),
                           feed, start, end)
        part = _with_urls(ticks, {feed.name: feed}).select(
            "list_id", "poll_ts", "pos", "symbol", "url")
        out = part if out is None else out.unionByName(part)
    return out


def watchlist_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Watchlist entries that make every poll of their list fail or repeat, and empty lists."""
    lists = TableFolder(spark, tables).read("watchlists").select("list_id", "feed", "symbols")
    entries = lists.select("list_id", "feed", F.posexplode("symbols").alias("pos", "symbol"))
    earlier = F.min("pos").over(Window.partitionBy("list_id", "symbol"))
    wrong_case = (F.when(F.col("feed") == "coin", F.col("symbol") != F.lower("symbol"))
                  .otherwise(F.col("symbol") != F.upper("symbol")))
    spaced = F.col("symbol").rlike(r"(?U)^\s|\s$")
    issue = (F.when(spaced, F.lit("white_space"))
             .when(wrong_case, F.lit("case"))
             .when(earlier < F.col("pos"), F.lit("repeat")))
    flagged = entries.select("list_id", F.col("pos").cast("int").alias("pos"), "symbol",
                             issue.alias("issue")).where(F.col("issue").isNotNull())
    empty = (lists.where(F.size("symbols") == 0)
             .select("list_id", F.lit(None).cast("int").alias("pos"),
                     F.lit(None).cast("string").alias("symbol"), F.lit("empty").alias("issue")))
    return flagged.unionByName(empty)


def market_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Stored stock rows inside the stock session, Monday to Friday 14:00-21:59 UTC."""
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    stock = feeds.get("stock")
    session = (feed_session("date", stock) if stock is not None
               else in_session("date", **STOCK_SESSION))
    return (TableFolder(spark, tables).read("stock_records")
            .where(session).select("id", "stock", "date"))


def events_market_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Shared events inside the stock session calendar (weekdays, hours 14 to 21 UTC)."""
    use_utc(spark)
    return (TableFolder(spark, tables).read("events")
            .where(in_session("ts", **STOCK_SESSION)).select("event_id", "ts"))


def events_poll_buckets(spark: SparkSession, tables: str, minutes: int = 5) -> DataFrame:
    """Shared events per five-minute poll bucket: count, first event id, distinct event types."""
    use_utc(spark)
    events = TableFolder(spark, tables).read("events").where(F.col("ts").isNotNull())
    bucket = floor_to_minutes("ts", minutes).cast("timestamp_ntz")
    return (events.groupBy(bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.min("event_id").alias("first_event_id"),
                 F.count_distinct("event_type").alias("symbols")))
