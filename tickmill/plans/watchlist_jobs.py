"""Reports per watchlist: what its symbols were worth, and whether its polls reached the topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmill.feeds import Feed, feeds_from
from tickmill.functions.calendar import floor_to_minutes
from tickmill.functions.json_messages import parse_record, payload_text, split_elements
from tickmill.plans.price_analytics import ticker_in
from tickmill.plans.schedule_jobs import poll_grid_of
from tickmill.session import use_utc
from tickmill.sources.catalog import TableFolder
from tickmill.sources.topics import read_topic_export

# A message delivers the poll that was scheduled at most this many minutes before it.
DELIVERY_MINUTES = 5


def _symbol(feed: Feed, name: Column) -> Column:
    """The watchlist symbol of a recorded name: the ticker in scraped names, else the name itself."""
    return ticker_in(name) if feed.name_is_scraped else name


def _hourly_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Last price above zero of every feed's symbol in every hour that has one."""
    folder = TableFolder(spark, tables)
    parts = []
    for feed in feeds_from(spark, tables).values():
        rows = folder.read(feed.table).where(F.col("price") > 0).select(
            F.lit(feed.name).alias("feed"), _symbol(feed, F.col(feed.name_field)).alias("symbol"),
            F.date_trunc("hour", "date").cast("timestamp_ntz").alias("hour"),
            F.col("price").cast("double").alias("price"), "date", "id")
        parts.append(rows.where(F.col("symbol").isNotNull()))
    return (reduce(DataFrame.unionByName, parts).groupBy("feed", "symbol", "hour")
            .agg(F.max_by("price", F.struct("date", "id")).alias("price")))


def watchlist_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly value of 100 put into each watchlist's symbols in equal parts.

    It starts in the first hour by whose end every symbol with stored prices has one.  An hour
    without a new price keeps the last one, however old.
    """
    use_utc(spark)
    one_hour = F.expr("INTERVAL 1 HOUR")
    hourly = _hourly_prices(spark, tables)
    entries = (TableFolder(spark, tables).read("watchlists")
               .select("list_id", "feed", F.explode("symbols").alias("symbol")).distinct())
    spans = hourly.groupBy("feed", "symbol").agg(F.min("hour").alias("first"),
                                                 F.max("hour").alias("last"))
    lists = (entries.join(spans, ["feed", "symbol"]).groupBy("list_id", "feed")
             .agg(F.max("first").alias("base"), F.max("last").alias("end"),
                  F.count("*").cast("int").alias("members")))
    # One row per symbol and hour, so these windows grow with the time span and not with the rows.
    following = Window.partitionBy("feed", "symbol").orderBy("hour")
    held = hourly.withColumn("until", F.lead("hour").over(following) - one_hour)
    member = Window.partitionBy("list_id", "feed", "symbol")
    base_price = F.max(F.when(F.col("hour") <= F.col("base"), F.struct("hour", "price"))).over(member)
    hours = F.sequence(F.greatest("hour", "base"), F.coalesce("until", "end"), one_hour)
    return (entries.join(held, ["feed", "symbol"]).join(lists, ["list_id", "feed"])
            .withColumn("ratio", F.col("price") / base_price["price"])
            .where(F.coalesce("until", "end") >= F.col("base"))
            .select("list_id", "members", "ratio", F.explode(hours).alias("hour"))
            .groupBy("list_id", "hour", "members")
            .agg((100 * F.avg("ratio")).alias("value"))
            .select("list_id", "hour", "members", "value"))


def _roster(symbols: Column) -> Column:
    """A short key for a list of symbols in order; null if a symbol is null."""
    return F.when(~F.exists(symbols, lambda s: s.isNull()), F.sha2(F.to_json(symbols), 256))


def _messages_by_roster(messages: DataFrame, feed: Feed) -> DataFrame:
    """feed, roster and timestamp of every message of the feed's topic that names a whole list."""
    schema = feed.record_schema()
    names = F.transform(split_elements(payload_text("value")),
                        lambda e: parse_record(e, schema)[feed.record_name_key])
    return (messages.where(F.col("topic") == feed.topic)
            .select(F.lit(feed.name).alias("feed"), "timestamp", names.alias("names"))
            .select("feed", _roster(F.transform("names", lambda n: _symbol(feed, n))).alias("roster"),
                    "timestamp")
            .where(F.col("roster").isNotNull()))


def _delivered_rosters(messages: DataFrame, feed: Feed) -> DataFrame:
    """How many messages brought each list of symbols in each five minutes."""
    return (_messages_by_roster(messages, feed)
            .groupBy("feed", "roster", floor_to_minutes("timestamp", DELIVERY_MINUTES).alias("poll_ts"))
            .agg(F.count("*").alias("messages")))


def poll_delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per watchlist and UTC day: polls scheduled, delivered, delivered twice, and the longest outage.

    A poll is delivered by a message within its five minutes that carries exactly the list's
    symbols, so lists with equal symbols share their messages.
    """
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    folder = TableFolder(spark, tables)
    lists = folder.read("watchlists").where(F.size("symbols") > 0)
    messages = read_topic_export(spark, folder.path("topic_messages"))
    brought = reduce(DataFrame.unionByName,
                     [_delivered_rosters(messages, feed) for feed in feeds.values()])
    rosters = lists.select("list_id", "feed", _roster(F.col("symbols")).alias("roster")).distinct()
    polls = (poll_grid_of(lists, feeds).join(rosters, ["list_id", "feed"])
             .join(brought, ["feed", "roster", "poll_ts"], "left")
             .select("list_id", F.to_date("poll_ts").alias("day"), "poll_ts",
                     F.coalesce("messages", F.lit(0)).alias("messages")))
    # A day has at most 288 polls of a list.  Every delivery starts a new run of misses.
    so_far = Window.partitionBy("list_id", "day").orderBy("poll_ts")
    return (polls.withColumn("run", F.count_if(F.col("messages") > 0).over(so_far))
            .groupBy("list_id", "day", "run")
            .agg(F.count("*").alias("scheduled"), F.count_if(F.col("messages") > 0).alias("delivered"),
                 F.count_if(F.col("messages") > 1).alias("repeated"),
                 F.count_if(F.col("messages") == 0).alias("missed"))
            .groupBy("list_id", "day")
            .agg(F.sum("scheduled").alias("scheduled"), F.sum("delivered").alias("delivered"),
                 F.sum("repeated").alias("repeated"), F.max("missed").alias("longest_outage")))


def _left_over(events: DataFrame, order: list[Column], takes: Column, name: str) -> DataFrame:
    """Add `name`: whether a taking event (`takes`) finds nothing to take among the events before it.

    Takers minus the others, counted along the order, reach a new height exactly where a taker goes without.
    """
    so_far = Window.partitionBy("list_id").orderBy(*order)
    up_to = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    counted = events.withColumn("height", F.sum(F.when(takes, 1).otherwise(-1)).over(up_to))
    return (counted.withColumn(name, takes & (F.col("height") > F.greatest(
        F.lit(0), F.coalesce(F.max("height").over(before), F.lit(0))))).drop("height"))


def align_messages(polls: DataFrame, messages: DataFrame) -> DataFrame:
    """Give each message to the poll it came from: list_id, poll_ts and message_ts (null without one).

    `polls` has list_id and poll_ts, `messages` list_id and timestamp, each without repeats.  No
    message comes before its poll, and earlier messages belong to earlier polls.  Of all such pairings this
    is the one with the most pairs, and then with the least time between polls and messages.

    It takes the earliest messages that can have a poll, and the latest polls that can have a message.  There
    are equally many, and the first of one belong to the first of the other.  So three passes in order of
    time replace the search.  A list has few hundred polls a day, which bounds its window by the time span.
    """
    events = (polls.select("list_id", F.col("poll_ts").alias("at"), F.lit(False).alias("sent"))
              .unionByName(messages.select("list_id", F.col("timestamp").alias("at"),
                                           F.lit(True).alias("sent"))))
    sent = F.col("sent")
    marked = _left_over(events, [F.col("at"), sent], sent, "no_poll")
    marked = _left_over(marked, [F.desc("at"), F.desc("sent")], ~sent, "no_message")
    paired = ~F.col("no_poll") & ~F.col("no_message")
    # Events that are left over get negative numbers of their own.
    nth = F.row_number().over(Window.partitionBy("list_id", "sent", paired).orderBy("at"))
    return (marked.withColumn("nth", F.when(paired, nth).otherwise(-nth)).where(~F.col("no_poll"))
            .groupBy("list_id", "nth")
            .agg(F.min(F.when(~sent, F.col("at"))).alias("poll_ts"),
                 F.min(F.when(sent, F.col("at"))).alias("message_ts"))
            .select("list_id", "poll_ts", "message_ts"))


def poll_durations(spark: SparkSession, tables: str) -> DataFrame:
    """How long every scheduled poll took until its message, also when that was over five minutes.

    A poll without a message has nulls.  Messages sent twice count once, and lists with equal symbols share
    their messages.
    """
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    folder = TableFolder(spark, tables)
    lists = folder.read("watchlists").where(F.size("symbols") > 0)
    envelopes = read_topic_export(spark, folder.path("topic_messages"))
    sent = reduce(DataFrame.unionByName,
                  [_messages_by_roster(envelopes, feed) for feed in feeds.values()]).distinct()
    rosters = lists.select("list_id", "feed", _roster(F.col("symbols")).alias("roster"))
    polls = poll_grid_of(lists, feeds).select("list_id", "poll_ts")
    seconds = (F.unix_micros("message_ts") - F.unix_micros("poll_ts")) / 1e6
    return (align_messages(polls, rosters.join(sent, ["feed", "roster"]).select("list_id", "timestamp"))
            .select("list_id", "poll_ts", "message_ts", seconds.alias("seconds"),
                    (seconds >= 60 * DELIVERY_MINUTES).alias("overrun")))
