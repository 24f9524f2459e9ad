"""Jobs that write the price tables: bootstrap, streaming ingest, backfills and table repairs.

Each job takes the folder of input tables and a work folder for the tables it writes.  Without
a work folder, a fresh one is made under the session's shared checkpoint folder, and the stored
`coin_records` and `stock_records` of the input folder serve as the tables' existing rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.feeds import Feed, feeds_from
from tickmill.functions.numbers import repair_decimal_price
from tickmill.operators.crawl import scrape_records
from tickmill.operators.ingest import conform_to_table
from tickmill.operators.loading import load_messages
from tickmill.operators.offset_ranges import outside_ranges
from tickmill.plans.topic_jobs import classify_messages
from tickmill.session import shared_dir, use_utc
from tickmill.sources.catalog import TableFolder
from tickmill.sources.price_tables import PriceTable
from tickmill.sources.topics import read_topic_export, stream_topic_export
from tickmill.streaming.table_stream import await_all, start_table_stream

UNIFIED_COLUMNS = ["feed", "id", "name", "price", "previous_close", "date"]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables and checkpoints, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def price_tables(spark: SparkSession, tables: str, root: str,
                 feeds: dict[str, Feed] | None = None) -> dict[str, PriceTable]:
    """The feeds' price tables in `root`, with the input folder's stored rows as existing rows."""
    feeds = feeds or feeds_from(spark, tables)
    folder = TableFolder(spark, tables)
    return {name: PriceTable(spark, feed, root, base=folder.path(feed.table))
            for name, feed in feeds.items()}


def for_each_feed(spark: SparkSession, feeds: dict[str, Feed],
                  work: Callable[[str, Feed], DataFrame | None]) -> DataFrame | None:
    """Run `work(name, feed)` for every feed at once and union the frames it returns.

    Each feed writes its own table, so the feeds' Spark jobs can share the executors instead of
    one feed's small staging, numbering and commit jobs waiting behind the other's.  The first
    failure is raised once every feed has stopped.
    """
    with ThreadPoolExecutor(max_workers=max(len(feeds), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(work), name, feed)
                   for name, feed in feeds.items()]
        parts = [f.result() for f in futures]
    out = None
    for part in parts:
        if part is not None:
            out = part if out is None else out.unionByName(part)
    return out


def as_unified(df: DataFrame, feed: Feed) -> DataFrame:
    """A feed's table rows in the shared quote layout: feed, id, name, price, previous_close, date."""
    prev = (F.col("previous_close") if "previous_close" in feed.value_columns
            else F.lit(None).cast("decimal(31,16)"))
    return df.select(F.lit(feed.name).alias("feed"), "id", F.col(feed.name_field).alias("name"),
                     "price", prev.alias("previous_close"), "date")


def bootstrap_price_tables(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Create both price tables when absent, keeping existing tables and rows; safe to rerun."""
    root = root or work_dir(spark, "bootstrap")
    out = []
    for table in price_tables(spark, tables, root).values():
        table.ensure()
        out.append((table.feed.table, table.row_count(), table.max_id() or None))
    return spark.createDataFrame(out, "table_name string, row_count bigint, max_id bigint")


def stream_feed_to_table(spark: SparkSession, tables: str, feed_name: str,
                         root: str | None = None, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None,
                         topic_path: str | None = None) -> PriceTable:
    """Stream one feed's topic into its table and wait until the available messages are in."""
    use_utc(spark)
    root = root or work_dir(spark, f"{feed_name}-stream")
    feed = feeds_from(spark, tables)[feed_name]
    table = price_tables(spark, tables, root)[feed_name]
    source = stream_topic_export(spark, topic_path or TableFolder(spark, tables).path("topic_messages"),
                                 feed.topic, max_files_per_trigger)
    query = start_table_stream(source, table, f"{feed_name}-stream", f"{root}/{feed_name}.checkpoint",
                               trigger or {"availableNow": True})
    await_all(spark, [query])
    return table


def coin_stream_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """The coin table after streaming the whole coin topic into it: old rows plus new serial rows."""
    return stream_feed_to_table(spark, tables, "coin").read()


def stock_stream_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """The stock table after streaming the whole stock topic into it."""
    return stream_feed_to_table(spark, tables, "stock").read()


def run_feed_streams(spark: SparkSession, tables: str, root: str, topic_path: str | None = None,
                     trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> dict[str, PriceTable]:
    """Run every feed's stream in one session, each topic into its own table and checkpoint.

    A failure of any stream stops the others and raises.
    """
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    targets = price_tables(spark, tables, root, feeds)
    path = topic_path or TableFolder(spark, tables).path("topic_messages")
    sources = {name: stream_topic_export(spark, path, feed.topic, max_files_per_trigger)
               for name, feed in feeds.items()}
    stream_topics(spark, list(feeds.values()), sources, targets, root,
                  trigger or {"availableNow": True})
    return targets


def stream_topics(spark: SparkSession, feeds: list[Feed], sources: dict[str, DataFrame],
                  write: dict[str, PriceTable], checkpoints: str,
                  trigger: dict | None = None) -> None:
    """Stream any number of topics into their tables until every stream ends.

    `sources` (streaming envelopes, from Kafka or an export) and `write` (target tables) are keyed
    by feed name, so broker, topics and targets are the caller's choice.  Without a `trigger` the
    streams run on; a failure of one stops the others and raises.
    """
    use_utc(spark)
    await_all(spark, [start_table_stream(sources[f.name], write[f.name], f"{f.name}-stream",
                                         f"{checkpoints}/{f.name}.checkpoint", trigger)
                      for f in feeds])


def both_feeds_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Both feeds streamed side by side; the final tables as one result with a feed column."""
    targets = run_feed_streams(spark, tables, work_dir(spark, "feeds-stream"))
    out = None
    for table in targets.values():
        part = as_unified(table.read(), table.feed)
        out = part if out is None else out.unionByName(part)
    return out


def backfill_from_topic(spark: SparkSession, tables: str, root: str,
                        topic_path: str | None = None) -> DataFrame:
    """Load every message of the topic export not yet in the tables; returns the rows added."""
    use_utc(spark)
    feeds = feeds_from(spark, tables)
    targets = price_tables(spark, tables, root, feeds)
    messages = read_topic_export(spark, topic_path or TableFolder(spark, tables).path(
        "topic_messages"), distinct=False)
    segment = f"backfill-{uuid.uuid4().hex[:12]}"

    def load(name: str, feed: Feed) -> DataFrame:
        table = targets[name]
        table.ensure()
        load_messages(table, messages.where(F.col("topic") == feed.topic), segment)
        return as_unified(table.read_segment(segment), feed)
    return for_each_feed(spark, feeds, load)


def topic_backfill_to_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Batch-replay the topic export into both tables, skipping messages already loaded."""
    return backfill_from_topic(spark, tables, work_dir(spark, "topic-backfill"))


# Poll times count microseconds; the rows of one list and day are numbered together.
DAY_MICROS = 86_400_000_000


def _poll_seq(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def backfill_from_crawl(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """Scrape complete polls from the crawl archive into both tables, dated by poll time.

    A poll counts as loaded by (feed, list_id, poll_ts); rerunning adds nothing twice.
    """
    use_utc(spark)
    folder = TableFolder(spark, tables)
    feeds = feeds_from(spark, tables)
    targets = price_tables(spark, tables, root, feeds)
    segment = f"crawl-{uuid.uuid4().hex[:12]}"

    def load(name: str, feed: Feed) -> DataFrame | None:
        table = targets[name]
        table.ensure()
        records = scrape_records(folder.read("watchlists"), folder.read("quote_pages"), feed, feeds)
        source = f"crawl:{feed.name}"
        loaded = table.loaded().where(F.col("source") == source)
        fresh = outside_ranges(records.withColumn("poll_seq", _poll_seq(F.col("poll_ts"))), loaded,
                               {"list_id": "part"}, "poll_seq")
        rows = fresh.select("list_id", "poll_seq", "pos",
                            F.col(feed.record_name_key).alias(feed.name_field),
                            *[F.col(k).alias(feed.column_for(k)) for k in feed.number_fields],
                            F.col("poll_ts").alias("date"))
        typed = conform_to_table(rows, feed, extra=("list_id", "poll_seq", "pos"))

        def polls(staged):
            return staged.select(F.lit(source).alias("source"), F.col("list_id").alias("part"),
                                 F.col("poll_seq").alias("seq")).distinct()
        table.append(typed, segment, polls, order=("list_id", "poll_seq", "pos"),
                     origin=("list_id", "pos"), block=DAY_MICROS)
        added = table.read_segment_output("origin", segment)
        if added is None:
            return None
        prev = (F.col("previous_close") if "previous_close" in feed.value_columns
                else F.lit(None).cast("decimal(31,16)"))
        return added.select(F.lit(feed.name).alias("feed"), "list_id", F.col("pos").cast("int"),
                            "id", F.col(feed.name_field).alias("name"), "price",
                            prev.alias("previous_close"), "date")
    return for_each_feed(spark, feeds, load)


def crawl_backfill_to_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Load the crawl archive's complete polls into both tables; returns the new rows."""
    return backfill_from_crawl(spark, tables, work_dir(spark, "crawl-backfill"))


AUDIT_COLUMNS = ["table_name", "rows", "distinct_ids", "min_id", "max_id", "repeated_rows",
                 "missing_ids", "gap_runs", "null_ids", "null_dates"]


def id_audit(rows: DataFrame, table_name: str) -> DataFrame:
    """Continuity of a price table's serial ids, as one row of counts.

    Serial ids are unique and dense, so repeated ids point to a write loaded twice and missing
    ids to a write lost or rolled back.  `missing_ids` counts ids absent between the lowest and
    highest id; `gap_runs` counts the runs they form.  Each row marks its own id and tells the
    next id that it has a predecessor; one grouping of the marks by id (partial aggregation
    first, so a repeated id cannot overload a task) gives copies and predecessors together.  The
    table is read once and nothing orders it as a whole.
    """
    def mark(id_col: Column, copy: int, no_date: Column, succ: int) -> Column:
        return F.struct(id_col.alias("id"), F.lit(copy).alias("copy"),
                        no_date.cast("int").alias("no_date"), F.lit(succ).alias("succ"))
    marks = rows.select(F.explode(F.array(
        mark(F.col("id"), 1, F.col("date").isNull(), 0),
        mark(F.col("id") + 1, 0, F.lit(False), 1))).alias("m")).select("m.*")
    per_id = marks.groupBy("id").agg(F.sum("copy").alias("copies"),
                                     F.sum("no_date").alias("no_date"),
                                     F.max("succ").alias("has_prev"))
    has_id = F.col("id").isNotNull()
    present = has_id & (F.col("copies") > 0)
    totals = per_id.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.count_if(present).alias("distinct_ids"),
        F.min(F.when(present, F.col("id"))).alias("min_id"),
        F.max(F.when(present, F.col("id"))).alias("max_id"),
        F.coalesce(F.sum(F.when(present, F.col("copies") - 1)), F.lit(0)).alias("repeated_rows"),
        F.count_if(present & (F.col("has_prev") == 0)).alias("starts"),
        F.coalesce(F.sum(F.when(~has_id, F.col("copies"))), F.lit(0)).alias("null_ids"),
        F.coalesce(F.sum("no_date"), F.lit(0)).alias("null_dates"))
    return totals.select(
        F.lit(table_name).alias("table_name"), F.col("rows").cast("long"),
        F.col("distinct_ids").cast("long"), "min_id", "max_id",
        F.col("repeated_rows").cast("long"),
        F.coalesce(F.col("max_id") - F.col("min_id") + 1 - F.col("distinct_ids"), F.lit(0))
        .cast("long").alias("missing_ids"),
        F.greatest(F.col("starts") - 1, F.lit(0)).cast("long").alias("gap_runs"),
        F.col("null_ids").cast("long"), F.col("null_dates").cast("long"))


def serial_id_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Id continuity of the stored coin_records and stock_records, one row per table."""
    folder = TableFolder(spark, tables)
    out = None
    for feed in feeds_from(spark, tables).values():
        part = id_audit(folder.read(feed.table), feed.table)
        out = part if out is None else out.unionByName(part)
    return out


def dedup_copies(rows: DataFrame, feed: Feed) -> DataFrame:
    """Keep the lowest id of every group of rows equal in name, values and date (nulls equal)."""
    keys = [feed.name_field, *feed.value_columns, "date"]
    # Every column but the (never null) id is part of the key, so the kept row is the group's
    # lowest id: a partial aggregation, which reduces a much-copied row inside each task
    # instead of sending all its copies to one window task.
    return rows.groupBy(*keys).agg(F.min("id").alias("id")).select(*rows.columns)


def record_dedup(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Remove rows a restart loaded twice into coin_records, keeping each first-loaded copy."""
    root = root or work_dir(spark, "record-dedup")
    table = price_tables(spark, tables, root)["coin"]
    table.ensure()
    table.replace(dedup_copies(table.read(), table.feed))
    return table.read()


def stored_price_repair(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Store each coin price as the shortest decimal of its 32-bit float and report the changes."""
    root = root or work_dir(spark, "price-repair")
    table = price_tables(spark, tables, root)["coin"]
    table.ensure()
    before = table.read()
    fixed = before.withColumn("price_fixed", repair_decimal_price("price"))
    report = fixed.select("id", "price", "price_fixed",
                          F.coalesce(F.col("price_fixed") != F.col("price"), F.lit(False))
                          .alias("changed"))
    table.replace(fixed.withColumn("price", F.col("price_fixed")))
    return report


def coin_stream_with_quarantine(spark: SparkSession, tables: str,
                                root: str | None = None) -> DataFrame:
    """Stream the coin topic loading only well-formed messages; faulty ones go to quarantine."""
    use_utc(spark)
    root = root or work_dir(spark, "coin-quarantine")
    feeds = feeds_from(spark, tables)
    table = price_tables(spark, tables, root, feeds)["coin"]
    source = stream_topic_export(spark, TableFolder(spark, tables).path("topic_messages"),
                                 feeds["coin"].topic)
    query = start_table_stream(source, table, "coin-quarantine", f"{root}/coin.checkpoint",
                               {"availableNow": True},
                               classify=lambda msgs: classify_messages(msgs, feeds))
    await_all(spark, [query])
    quarantined = table.read_output("quarantine")
    if quarantined is None:
        return spark.createDataFrame(
            [], "topic string, partition int, offset bigint, timestamp timestamp, reason string, "
                "elements int, payload string")
    return quarantined
