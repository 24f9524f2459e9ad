"""Jobs over the topic export: typed ingest, raw reads and message-level quality checks.

Every job reads `topic_messages` with the fixed envelope schema and treats rows that repeat a
(topic, partition, offset) as one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmill.feeds import Feed, feeds_from
from tickmill.functions.json_messages import (element_kind, element_text, object_keys,
                                              parse_record, payload_text, record_variant, split_elements,
                                              split_variants)
from tickmill.operators.ids import MESSAGE_BLOCK, assign_serial_ids
from tickmill.operators.ingest import ingest
from tickmill.operators.sequence import next_in_order, running_max_before
from tickmill.session import keep_last_of_repeated_keys, use_utc
from tickmill.sources.catalog import TableFolder
from tickmill.sources.topics import ENVELOPE_COLUMNS, read_topic_export

# A message is late when its timestamp is this far before an earlier offset's timestamp.
LATE_AFTER_SECONDS = 600
# Relative standard deviation asked of the distinct-name sketch (the check allows five percent).
NAME_SKETCH_RSD = 0.01


def _messages(spark: SparkSession, tables: str, topic: str | None = None) -> DataFrame:
    return read_topic_export(spark, TableFolder(spark, tables).path("topic_messages"), topic)


def topic_ingest(spark: SparkSession, tables: str, feed_name: str) -> DataFrame:
    """Typed rows of every message of a feed's topic, one per array element."""
    use_utc(spark)
    feed = feeds_from(spark, tables)[feed_name]
    return ingest(_messages(spark, tables, feed.topic), feed)


def coin_topic_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Coin messages to (partition, offset, pos, coin, price, date), as the streaming job types them."""
    return topic_ingest(spark, tables, "coin")


def stock_topic_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stock messages to (partition, offset, pos, stock, price, previous_close, date)."""
    return topic_ingest(spark, tables, "stock")


def topic_read(spark: SparkSession, tables: str, topic: str = "coin_quotes") -> DataFrame:
    """One topic as the seven-column envelope, one row per message, payloads untouched."""
    return _messages(spark, tables, topic).select(*ENVELOPE_COLUMNS)


def stock_topic_read(spark: SparkSession, tables: str) -> DataFrame:
    """The stock topic as the seven-column envelope."""
    return topic_read(spark, tables, "stock_quotes")


def message_elements(spark: SparkSession, tables: str) -> DataFrame:
    """Raw array elements of every message with position and JSON kind, before any typing."""
    keep_last_of_repeated_keys(spark)
    msgs = _messages(spark, tables)
    exploded = msgs.select("topic", "partition", "offset", F.posexplode(
        split_variants(payload_text("value"))).alias("pos", "v"))
    return exploded.select("topic", "partition", "offset", "pos",
                           element_kind("v").alias("kind"), element_text("v").alias("element"))


def record_shape_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic and day, every key and value type that poll records carry, and where each came first.

    `is_new` marks what no record of an earlier day had, such as a renamed key or a price that turned into
    text.
    """
    use_utc(spark)
    keep_last_of_repeated_keys(spark)
    elements = _messages(spark, tables).select(
        "topic", F.to_date("timestamp").alias("day"), F.struct("timestamp", "partition", "offset").alias("at"),
        F.explode(split_elements(payload_text("value"))).alias("element"))
    records = elements.select("topic", "day", "at", record_variant("element").alias("record")).where(
        F.col("record").isNotNull())
    fields = records.lateralJoin(spark.tvf.variant_explode(F.col("record").outer()))
    shapes = (fields.groupBy("topic", "day", "key", element_kind("value").alias("type"))
              .agg(F.count("*").alias("records"), F.min("at").alias("first")))
    daily = records.groupBy("topic", "day").agg(F.count("*").alias("of_records"))
    # One row per day and shape is left here.
    ever = F.min("day").over(Window.partitionBy("topic", "key", "type"))
    return (shapes.withColumn("is_new", F.col("day") == ever).join(daily, ["topic", "day"])
            .select("topic", "day", "key", "type", "records", "of_records",
                    F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"), "is_new"))


def _other_feed_keys(feeds: dict[str, Feed], feed: Feed) -> tuple[str, list[str]]:
    """The other feed's name and the record keys it has that this feed's records lack."""
    other = next(f for f in feeds.values() if f.name != feed.name)
    return other.name, [k for k in other.record_keys if k not in feed.record_keys]


def _bad_record(feed: Feed):
    def check(r):
        bad = r.getField(feed.record_name_key).isNull()
        for key in feed.number_fields:
            v = r.getField(key)
            bad = bad | v.isNull() | F.isnan(v)
        return bad
    return check


def classify_messages(envelopes: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """Every message with `reason` (null when well-formed), `elements` and `payload` text.

    Reasons, first that applies: null_value, not_array, empty, wrong_feed (an element carries the
    other feed's name key), bad_element (an element types to a null name or a null or NaN number).
    The payload is split once, and each element is parsed once per feed, in projections that
    the reason expressions then read.
    """
    split = envelopes.select("*", payload_text("value").alias("payload")) \
        .withColumn("_parts", split_elements("payload"))
    parts = F.col("_parts")
    def parser(schema):
        return lambda e: parse_record(e, schema)

    parsed = split.select("*", F.transform(parts, lambda e: object_keys(e)).alias("_keys"),
                          *[F.transform(parts, parser(f.record_schema())).alias(f"_rec_{f.name}")
                            for f in feeds.values()])
    by_topic = None
    for feed in feeds.values():
        other_name, _ = _other_feed_keys(feeds, feed)
        other_key = feeds[other_name].record_name_key
        wrong = F.exists("_keys", lambda k: F.coalesce(F.array_contains(k, other_key),
                                                       F.lit(False)))
        bad = F.exists(f"_rec_{feed.name}", _bad_record(feed))
        reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
                  .when(parts.isNull(), F.lit("not_array"))
                  .when(F.size(parts) == 0, F.lit("empty"))
                  .when(wrong, F.lit("wrong_feed"))
                  .when(bad, F.lit("bad_element")))
        branch = F.col("topic") == feed.topic
        by_topic = (F.when(branch, reason) if by_topic is None
                    else by_topic.when(branch, reason))
    out = parsed.select(*envelopes.columns, "payload", by_topic.alias("reason"),
                        F.when(parts.isNotNull(), F.size(parts)).cast("int").alias("elements"))
    return out


def message_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that would load no rows or broken rows, with the first reason that applies."""
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    topics = [f.topic for f in feeds.values()]
    msgs = _messages(spark, tables).where(F.col("topic").isin(topics))
    return (classify_messages(msgs, feeds).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason", "elements", "payload"))


def misrouted_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose records carry keys of the other feed, e.g. stock polls in the coin topic."""
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    msgs = _messages(spark, tables)
    parts = split_elements(payload_text("value"))
    out = None
    for feed in feeds.values():
        other_name, keys = _other_feed_keys(feeds, feed)
        foreign = F.size(F.filter(parts, lambda e: F.arrays_overlap(
            F.coalesce(object_keys(e), F.array().cast("array<string>")),
            F.array(*[F.lit(k) for k in keys]))))
        part = (msgs.where(F.col("topic") == feed.topic)
                .select("topic", "partition", "offset", "timestamp",
                        F.lit(other_name).alias("expected_feed"),
                        foreign.cast("int").alias("records")))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("records") > 0)


def duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Producer retries: later copies of a message with the same topic, payload and timestamp."""
    msgs = _messages(spark, tables).where(F.col("value").isNotNull())
    key = ["topic", "timestamp", "value"]
    # Copies are counted by a partial aggregation and joined back, so one message retried very
    # often is reduced inside each task and its rows can be split by the skew-join handling,
    # instead of meeting in one window task.
    groups = (msgs.groupBy(*key)
              .agg(F.min(F.struct("partition", "offset")).alias("orig"),
                   F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    marked = msgs.select(*key, "partition", "offset").join(groups, key)
    return (marked.where((F.col("partition") != F.col("orig.partition")) |
                         (F.col("offset") != F.col("orig.offset")))
            .select("topic", "partition", "offset",
                    F.col("orig.partition").alias("original_partition"),
                    F.col("orig.offset").alias("original_offset"), "copies"))


def late_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages stamped long before a message at a lower offset of the same partition."""
    msgs = _messages(spark, tables).select("topic", "partition", "offset", "timestamp")
    withmax = running_max_before(msgs, ["topic", "partition"], "offset",
                                 F.floor(F.col("offset") / MESSAGE_BLOCK), "timestamp",
                                 "prior_max")
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / 1e6
    return (withmax.where(F.col("prior_max").isNotNull() & (lateness > LATE_AFTER_SECONDS))
            .select("topic", "partition", "offset", "timestamp", "prior_max",
                    lateness.alias("lateness_seconds")))


def offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of offsets missing between the lowest and highest offset present in a partition."""
    offsets = _messages(spark, tables).select("topic", "partition", "offset")
    linked = next_in_order(offsets, ["topic", "partition"], ["offset"],
                           F.floor(F.col("offset") / MESSAGE_BLOCK), ["offset"])
    gaps = linked.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select("topic", "partition", (F.col("offset") + 1).alias("first_missing"),
                       (F.col("next_offset") - 1).alias("last_missing"),
                       (F.col("next_offset") - F.col("offset") - 1).alias("missing"))


def message_volume_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic and UTC day: messages, unreadable messages, records carried and payload bytes."""
    use_utc(spark)
    msgs = _messages(spark, tables)
    parts = split_elements(payload_text("value"))
    return (msgs.select("topic", F.to_date("timestamp").alias("day"),
                        parts.isNull().alias("unreadable"), F.size(parts).alias("n"),
                        F.octet_length("value").alias("bytes"))
            .groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("unreadable").alias("unreadable"),
                 F.coalesce(F.sum(F.when(~F.col("unreadable"), F.col("n"))), F.lit(0))
                 .cast("long").alias("records"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")))


def approx_daily_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct instrument names per topic and UTC day, from a mergeable sketch."""
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    out = None
    for feed in feeds.values():
        rows = ingest(_messages(spark, tables, feed.topic), feed)
        part = (rows.where(F.col(feed.name_field).isNotNull())
                .select(F.lit(feed.topic).alias("topic"), F.to_date("date").alias("day"),
                        F.col(feed.name_field).alias("name")))
        out = part if out is None else out.unionByName(part)
    return (out.groupBy("topic", "day")
            .agg(F.approx_count_distinct("name", NAME_SKETCH_RSD).cast("long").alias("names")))


def serial_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids for ingested coin rows continuing after the table's highest id, in (partition, offset, pos)."""
    rows = coin_topic_ingest(spark, tables).select("partition", "offset", "pos")
    stored = TableFolder(spark, tables).read("coin_records")
    base = stored.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    return assign_serial_ids(rows, base).select("partition", "offset", "pos", "id")
