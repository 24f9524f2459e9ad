"""Stream monitors over the topics: latest prices, hourly bars, de-duplicated messages, message
counts, price-spike alerts and quote-gap alerts.

Two shapes of stateful job are used:

* **Aggregations** (latest price, hourly bars, message de-duplication, counts) are streaming
  `groupBy` aggregations in update mode.  Each micro-batch's changed groups are appended by
  `foreachBatch` to `<path>/batch=<id>`; a replayed batch appends the same versions again, and
  nothing is ever deleted.  The current result is the newest version of every key
  (`Changelog.read`), read from the latest snapshot of all keys plus the batches after it.
  No watermark is set: a late message still updates its group, as the results require.
* **Order-dependent alerts** (spikes, gaps) compare each row with the previous row of its coin in
  message time, and a late message can change that predecessor.  Each batch stores its new rows
  partitioned by day, then recomputes the alerts of the (coin, day) blocks it touched, and of
  the next non-empty block of each, from the stored rows of those blocks and their predecessors.
  The result per block is replaced as a whole (`batch=<id>` versions again), so the work per
  batch follows the batch, not the history.  Inside the loaded days the walk runs in hour
  blocks, so one busy coin's day is still spread over many tasks.

Exported copies of a message (same topic, partition and offset) are dropped; the state for it holds
ranges of offsets and not single messages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)
from pyspark.sql.window import Window

from tickmill.feeds import Feed
from tickmill.functions.calendar import floor_to_minutes
from tickmill.functions.json_messages import payload_text, split_elements
from tickmill.operators.ingest import ingest
from tickmill.operators.sequence import previous_in_order
from tickmill.session import keyed_state
from tickmill.sources.price_tables import read_if_present
from tickmill.streaming.seen_offsets import distinct_stream

_TYPES = {"string": StringType(), "double": DoubleType(), "int": IntegerType(),
          "bigint": LongType(), "timestamp": TimestampType(), "binary": BinaryType()}


def _schema(ddl: str) -> StructType:
    """A schema from `name type, ...` text, built without a running session."""
    fields = [f.strip().split() for f in ddl.split(",")]
    return StructType([StructField(name, _TYPES[kind]) for name, kind in fields])


def _path_exists(spark: SparkSession, path: str) -> bool:
    return read_if_present(spark, path) is not None


class Changelog:
    """Versions of keyed rows written per micro-batch; reading gives the newest per key.

    With `prefer`, an expression over the rows, reading gives the version where it's highest instead.

    Every `snapshot_every` batches the newest version of every key is also written as a
    snapshot, and a pointer row naming it is written once the snapshot is complete.  A read
    takes the newest complete snapshot and only the batches after it (pruned on the `batch`
    folder), so its work follows the result and the recent batches, not the whole history.
    A crash while snapshotting leaves no pointer, and the read falls back to the older one.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType,
                 snapshot_every: int | None = 256, prefer: str = "batch"):
        self.prefer = prefer
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), keys, schema
        self.snapshot_every = snapshot_every
        self.snapshot_dir = f"{self.path}.snapshots"
        self.pointer_dir = f"{self.path}.snapshot-pointers"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Appending never deletes; a replayed batch adds the same versions again, which the
        # read treats as one.
        batch.write.mode("append").parquet(f"{self.path}/batch={batch_id}")
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            self.snapshot(batch_id)

    def _latest_snapshot(self):
        """The newest complete snapshot's pointer row (upto, folder), or None."""
        try:
            return (self.spark.read.schema("upto long, folder string")
                    .option("recursiveFileLookup", "true").parquet(self.pointer_dir)
                    .orderBy(F.col("upto").desc()).first())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _newest(self, upto: int | None = None) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        versions = (self.spark.read.parquet(self.path).select(
            *cols, F.col("batch").cast("long").alias("batch")))
        if upto is not None:
            versions = versions.where(F.col("batch") <= upto)
        snap = self._latest_snapshot()
        if snap is not None and (upto is None or snap["upto"] <= upto):
            stored = (self.spark.read.schema(self.schema).parquet(snap["folder"])
                      .select(*cols, F.lit(snap["upto"]).cast("long").alias("batch")))
            versions = stored.unionByName(versions.where(F.col("batch") > snap["upto"]))
        values = [c for c in cols if c not in self.keys]
        newest = F.max_by(F.struct(*values), F.expr(self.prefer)).alias("v")
        return versions.groupBy(*self.keys).agg(newest).select(*self.keys, "v.*").select(*cols)

    def snapshot(self, upto: int) -> None:
        """Write the newest version of every key as of batch `upto`, then its pointer."""
        folder = f"{self.snapshot_dir}/{upto:012d}.{uuid.uuid4().hex[:12]}"
        self._newest(upto).write.parquet(folder)
        (self.spark.createDataFrame([(upto, folder)], "upto long, folder string")
         .coalesce(1).write.parquet(f"{self.pointer_dir}/{upto:012d}.{uuid.uuid4().hex[:12]}"))

    def read(self) -> DataFrame:
        if not _path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self._newest()


def _start(df: DataFrame, name: str, checkpoint: str, write, trigger: dict | None,
           mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    with keyed_state(df.sparkSession):
        return writer.start()


def priced_rows(envelopes: DataFrame, feed: Feed) -> DataFrame:
    """Ingested rows with a name and a finite price."""
    rows = ingest(distinct_stream(envelopes), feed)
    price = F.col("price")
    return rows.where(F.col(feed.name_field).isNotNull() & price.isNotNull() & ~F.isnan(price))


# -- aggregations -----------------------------------------------------------------------------

LATEST_SCHEMA = _schema("coin string, price double, date timestamp")
BARS_SCHEMA = _schema(
    "coin string, hour timestamp, open double, high double, low double, close double, n bigint")
DEDUP_SCHEMA = _schema(
    "topic string, partition int, offset bigint, timestamp timestamp, value binary")
COUNTS_SCHEMA = _schema(
    "topic string, window_start timestamp, messages bigint, unreadable bigint, records bigint")


def start_latest_price(envelopes: DataFrame, feed: Feed, path: str, checkpoint: str,
                       trigger: dict | None = None) -> tuple[StreamingQuery, Changelog]:
    """Latest streamed price per coin: greatest date, ties to the highest partition, offset, pos."""
    spark = envelopes.sparkSession
    rows = priced_rows(envelopes, feed)
    latest = (rows.groupBy(F.col(feed.name_field).alias("coin"))
              .agg(F.max(F.struct("date", "partition", "offset", "pos", "price")).alias("m"))
              .select("coin", "m.price", "m.date"))
    log = Changelog(spark, path, ["coin"], LATEST_SCHEMA)
    return _start(latest, "latest-price", checkpoint, log.write_batch, trigger), log


def start_hourly_bars(envelopes: DataFrame, feed: Feed, path: str, checkpoint: str,
                      trigger: dict | None = None) -> tuple[StreamingQuery, Changelog]:
    """Hourly open, high, low, close and row count per coin, late messages included."""
    spark = envelopes.sparkSession
    rows = priced_rows(envelopes, feed)
    order = F.struct("date", "partition", "offset", "pos", "price")
    bars = (rows.groupBy(F.col(feed.name_field).alias("coin"),
                         F.date_trunc("hour", "date").alias("hour"))
            .agg(F.min(order).alias("o"), F.max(order).alias("c"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.count(F.lit(1)).alias("n"))
            .select("coin", "hour", F.col("o.price").alias("open"), "high", "low",
                    F.col("c.price").alias("close"), "n"))
    log = Changelog(spark, path, ["coin", "hour"], BARS_SCHEMA)
    return _start(bars, "hourly-bars", checkpoint, log.write_batch, trigger), log


def start_message_dedup(envelopes: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> tuple[StreamingQuery, Changelog]:
    """Each poll message once: of messages equal in topic, payload and timestamp, the lowest
    (partition, offset) passes; messages without a payload all pass.

    The stream itself keeps no state.  Every micro-batch adds its own first messages to the changelog,
    which gives the lowest of all batches, so retries may arrive however late.
    """
    spark = envelopes.sparkSession
    own = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
    marked = envelopes.select("*", F.when(F.col("value").isNull(), own)
                              .otherwise(F.sha2("value", 256)).alias("poll"))
    key = ["topic", "timestamp", "poll"]
    log = Changelog(spark, path, key, StructType(DEDUP_SCHEMA.fields + _schema("poll string").fields),
                    prefer="struct(-partition, -offset)")

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*key).agg(F.min(F.struct("partition", "offset", "value")).alias("m"))
        log.write_batch(first.select("topic", "m.partition", "m.offset", "timestamp", "m.value",
                                     "poll"), batch_id)

    return _start(marked, "message-dedup", checkpoint, write, trigger, "append"), log


def start_poll_counts(envelopes: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None, minutes: int = 5
                      ) -> tuple[StreamingQuery, Changelog]:
    """Messages, unreadable messages and records per topic and five-minute window of message time."""
    spark = envelopes.sparkSession
    parts = split_elements(payload_text("value"))
    counted = (distinct_stream(envelopes)
               .select("topic", floor_to_minutes("timestamp", minutes).alias("window_start"),
                       parts.isNull().alias("unreadable"), F.size(parts).alias("n"))
               .groupBy("topic", "window_start")
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count_if("unreadable").alias("unreadable"),
                    F.coalesce(F.sum(F.when(~F.col("unreadable"), F.col("n"))), F.lit(0))
                    .cast("long").alias("records")))
    log = Changelog(spark, path, ["topic", "window_start"], COUNTS_SCHEMA)
    return _start(counted, "poll-counts", checkpoint, log.write_batch, trigger), log


OUTAGE_SCHEMA = _schema("poll_ts timestamp, silent_feed string, messages bigint")


def start_feed_outages(envelopes: DataFrame, feeds: list[Feed], common_ticks: DataFrame, path: str,
                       checkpoint: str, trigger: dict | None = None, minutes: int = 5
                       ) -> tuple[StreamingQuery, Changelog]:
    """Alerts for ticks of `common_ticks` (poll_ts) at which one of two feeds is silent.

    Both topics are counted per tick in one stream.  An alert is a version of its tick: a late message
    of the silent feed writes a version without `silent_feed`, which withdraws the alert.
    """
    spark = envelopes.sparkSession
    one, other = feeds
    counts = [F.count_if(F.col("topic") == f.topic) for f in feeds]
    per_tick = (distinct_stream(envelopes)
                .groupBy(floor_to_minutes("timestamp", minutes).alias("poll_ts"))
                .agg(counts[0].alias("one"), counts[1].alias("other")))
    silent = F.when(F.col("one") == 0, F.lit(one.name)).when(F.col("other") == 0, F.lit(other.name))
    log = Changelog(spark, path, ["poll_ts"], OUTAGE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch.join(common_ticks, "poll_ts", "left_semi").select(
            "poll_ts", silent.alias("silent_feed"), F.greatest("one", "other").alias("messages")), batch_id)

    return _start(per_tick, "feed-outages", checkpoint, write, trigger), log


# -- order-dependent alerts -------------------------------------------------------------------

def _day(col: str = "date"):
    return F.datediff(F.to_date(col), F.lit("1970-01-01"))


class BlockAlerts:
    """Alerts that compare each row with the previous row of its key, kept per (key, day) block.

    `identity` columns identify a row (copies are stored once); `order` columns put a key's rows
    in sequence; `alerts(linked)` receives the rows of the recomputed blocks with `prev_<c>` for
    every column of `carry` and returns alert rows carrying `key` and `_day`.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, identity: list[str],
                 order: list[str], carry: list[str], alerts, schema: StructType):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.identity, self.order, self.carry = identity, order, carry
        self.alerts, self.schema = alerts, schema
        self.rows_path = f"{self.root}/rows"
        self.blocks_path = f"{self.root}/blocks"
        self.alerts_path = f"{self.root}/alerts"

    def _committed(self, path: str, batch_id: int) -> DataFrame | None:
        if not _path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).where(F.col("batch") < batch_id)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        key = self.key
        new = rows.withColumn("_day", _day()).dropDuplicates(self.identity)
        seen = self._committed(self.rows_path, batch_id)
        if seen is not None:
            touched_days = new.select(key, "_day").distinct()
            earlier = seen.join(touched_days, [key, "_day"], "left_semi").select(*self.identity)
            new = new.join(earlier, self.identity, "left_anti")
        new.write.mode("append").partitionBy("_day").parquet(f"{self.rows_path}/batch={batch_id}")
        fresh = (self.spark.read.parquet(f"{self.rows_path}/batch={batch_id}").drop("batch")
                 .dropDuplicates(self.identity)
                 if _path_exists(self.spark, f"{self.rows_path}/batch={batch_id}") else None)
        if fresh is None:
            return
        touched = fresh.select(key, "_day").distinct()
        touched.write.mode("append").parquet(f"{self.blocks_path}/batch={batch_id}")
        # All non-empty blocks (one small row per coin and day), linked to their neighbours.
        blocks = self.spark.read.parquet(self.blocks_path).where(F.col("batch") <= batch_id) \
            .select(key, "_day").distinct()
        w = Window.partitionBy(key).orderBy("_day")
        linked = blocks.select(key, "_day", F.lag("_day").over(w).alias("_prev_day"),
                               F.lead("_day").over(w).alias("_next_day"))
        hit = linked.join(touched, [key, "_day"], "left_semi")
        recompute = (hit.select(key, "_day")
                     .unionByName(hit.where(F.col("_next_day").isNotNull())
                                  .select(key, F.col("_next_day").alias("_day")))
                     .distinct())
        needed = (recompute.unionByName(hit.where(F.col("_prev_day").isNotNull())
                                        .select(key, F.col("_prev_day").alias("_day")))
                  .distinct())
        stored = (self.spark.read.parquet(self.rows_path).where(F.col("batch") <= batch_id)
                  .drop("batch").join(needed, [key, "_day"], "left_semi")
                  .dropDuplicates(self.identity))
        hour = F.floor(F.unix_seconds(F.col(self.order[0]).cast("timestamp")) / 3600)
        with_prev = previous_in_order(stored, [key], self.order, hour, self.carry)
        found = self.alerts(with_prev.join(recompute, [key, "_day"], "left_semi"))
        cols = [f.name for f in self.schema.fields]
        markers = recompute.select(key, "_day", F.lit(True).alias("_marker"))
        version = (found.select(key, "_day", *[c for c in cols if c != key])
                   .withColumn("_marker", F.lit(False))
                   .unionByName(markers, allowMissingColumns=True))
        version.write.mode("append").parquet(f"{self.alerts_path}/batch={batch_id}")

    def read(self) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        if not _path_exists(self.spark, self.alerts_path):
            return self.spark.createDataFrame([], self.schema)
        versions = self.spark.read.parquet(self.alerts_path)
        newest = versions.groupBy(self.key, "_day").agg(F.max("batch").alias("batch"))
        return (versions.join(newest, [self.key, "_day", "batch"], "left_semi")
                .where(~F.col("_marker")).select(*cols).distinct())


SPIKE_SCHEMA = _schema(
    "coin string, date timestamp, partition int, offset bigint, pos int, price double, "
    "prev_date timestamp, prev_price double, ratio double")
GAP_SCHEMA = _schema(
    "coin string, gap_start timestamp, gap_end timestamp, minutes double")


def start_spike_alerts(envelopes: DataFrame, feed: Feed, root: str, checkpoint: str,
                       ratio: float = 1.2, trigger: dict | None = None
                       ) -> tuple[StreamingQuery, BlockAlerts]:
    """Alerts for streamed prices more than `ratio` away from the coin's previous price."""
    spark = envelopes.sparkSession
    rows = (priced_rows(envelopes, feed).where(F.col("price") > 0)
            .where(F.col("price") != float("inf"))
            .select(F.col(feed.name_field).alias("coin"), "date", "partition", "offset", "pos",
                    "price"))

    def alerts(linked: DataFrame) -> DataFrame:
        r = F.col("price") / F.col("prev_price")
        return (linked.where(F.col("prev_price").isNotNull())
                .select("coin", "_day", "date", "partition", "offset", "pos", "price",
                        "prev_date", "prev_price", r.alias("ratio"))
                .where((F.col("ratio") > ratio) | (F.col("ratio") < 1 / ratio)))

    monitor = BlockAlerts(spark, root, "coin", ["coin", "partition", "offset", "pos"],
                          ["date", "partition", "offset", "pos"], ["date", "price"], alerts,
                          SPIKE_SCHEMA)
    return _start(rows, "spike-alerts", checkpoint, monitor.write_batch, trigger, "append"), monitor


def start_gap_alerts(envelopes: DataFrame, feed: Feed, root: str, checkpoint: str,
                     max_minutes: float = 15.0, trigger: dict | None = None
                     ) -> tuple[StreamingQuery, BlockAlerts]:
    """Alerts for consecutive distinct quote times of a coin more than `max_minutes` apart."""
    spark = envelopes.sparkSession
    rows = (ingest(distinct_stream(envelopes), feed)
            .where(F.col(feed.name_field).isNotNull())
            .select(F.col(feed.name_field).alias("coin"), "date"))

    def alerts(linked: DataFrame) -> DataFrame:
        minutes = (F.unix_micros("date") - F.unix_micros("prev_date")) / 60e6
        return (linked.where(F.col("prev_date").isNotNull())
                .select("coin", "_day", F.col("prev_date").alias("gap_start"),
                        F.col("date").alias("gap_end"), minutes.alias("minutes"))
                .where(F.col("minutes") > max_minutes))

    monitor = BlockAlerts(spark, root, "coin", ["coin", "date"], ["date"], ["date"], alerts,
                          GAP_SCHEMA)
    return _start(rows, "gap-alerts", checkpoint, monitor.write_batch, trigger, "append"), monitor
