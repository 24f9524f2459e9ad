"""Stream monitors run over the topic export until the available messages are consumed.

Each job streams `topic_messages` (new files arrive as new micro-batches), keeps its state and
results under a work folder (a fresh one under the shared checkpoint folder by default) and
returns the result table as it stands after the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.feeds import feeds_from
from tickmill.plans.schedule_jobs import poll_grid_of
from tickmill.plans.table_jobs import work_dir
from tickmill.session import use_utc
from tickmill.sources.catalog import TableFolder
from tickmill.sources.topics import stream_topic_export
from tickmill.streaming import monitors
from tickmill.streaming.table_stream import await_all

CATCH_UP = {"availableNow": True}


def _source(spark: SparkSession, tables: str, topic: str | None,
            topic_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    path = topic_path or TableFolder(spark, tables).path("topic_messages")
    return stream_topic_export(spark, path, topic, max_files_per_trigger)


def _run(spark, starter, root: str):
    query, result = starter
    await_all(spark, [query])
    return result.read()


def stream_latest_price(spark: SparkSession, tables: str, root: str | None = None,
                        topic_path: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest streamed price of every coin, kept up to date as messages arrive."""
    use_utc(spark)
    root = root or work_dir(spark, "latest-price")
    coin = feeds_from(spark, tables)["coin"]
    src = _source(spark, tables, coin.topic, topic_path, max_files_per_trigger)
    return _run(spark, monitors.start_latest_price(src, coin, f"{root}/result",
                                                   f"{root}/checkpoint", trigger or CATCH_UP),
                root)


def stream_hourly_bars(spark: SparkSession, tables: str, root: str | None = None,
                       topic_path: str | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly open, high, low and close bars per coin from the coin topic stream."""
    use_utc(spark)
    root = root or work_dir(spark, "hourly-bars")
    coin = feeds_from(spark, tables)["coin"]
    src = _source(spark, tables, coin.topic, topic_path, max_files_per_trigger)
    return _run(spark, monitors.start_hourly_bars(src, coin, f"{root}/result",
                                                  f"{root}/checkpoint", trigger or CATCH_UP),
                root)


def stream_message_dedup(spark: SparkSession, tables: str, root: str | None = None,
                         topic_path: str | None = None, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each poll message of both topics once: producer retries dropped from the stream."""
    use_utc(spark)
    root = root or work_dir(spark, "message-dedup")
    feeds = feeds_from(spark, tables)
    src = _source(spark, tables, None, topic_path, max_files_per_trigger)
    src = src.where(src["topic"].isin([f.topic for f in feeds.values()]))
    out = _run(spark, monitors.start_message_dedup(src, f"{root}/result", f"{root}/checkpoint",
                                                   trigger or CATCH_UP), root)
    return out.select("topic", "partition", "offset", "timestamp", "value")


def stream_poll_counts(spark: SparkSession, tables: str, root: str | None = None,
                       topic_path: str | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages, records and unreadable messages per topic and five-minute window, from the stream."""
    use_utc(spark)
    root = root or work_dir(spark, "poll-counts")
    feeds = feeds_from(spark, tables)
    src = _source(spark, tables, None, topic_path, max_files_per_trigger)
    src = src.where(src["topic"].isin([f.topic for f in feeds.values()]))
    return _run(spark, monitors.start_poll_counts(src, f"{root}/result", f"{root}/checkpoint",
                                                  trigger or CATCH_UP), root)


def stream_spike_alerts(spark: SparkSession, tables: str, root: str | None = None,
                        topic_path: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for streamed coin prices more than 20 percent away from the previous price."""
    use_utc(spark)
    root = root or work_dir(spark, "spike-alerts")
    coin = feeds_from(spark, tables)["coin"]
    src = _source(spark, tables, coin.topic, topic_path, max_files_per_trigger)
    return _run(spark, monitors.start_spike_alerts(src, coin, f"{root}/state",
                                                   f"{root}/checkpoint",
                                                   trigger=trigger or CATCH_UP), root)


def stream_gap_alerts(spark: SparkSession, tables: str, root: str | None = None,
                      topic_path: str | None = None, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for coins without a streamed quote for more than 15 minutes."""
    use_utc(spark)
    root = root or work_dir(spark, "gap-alerts")
    coin = feeds_from(spark, tables)["coin"]
    src = _source(spark, tables, coin.topic, topic_path, max_files_per_trigger)
    return _run(spark, monitors.start_gap_alerts(src, coin, f"{root}/state",
                                                 f"{root}/checkpoint",
                                                 trigger=trigger or CATCH_UP), root)


def stream_feed_outages(spark: SparkSession, tables: str, root: str | None = None,
                        topic_path: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Polls due for both feeds at which only one delivered: the silent feed and the other's messages."""
    use_utc(spark)
    root = root or work_dir(spark, "feed-outages")
    feeds = feeds_from(spark, tables)
    pair = [feeds["coin"], feeds["stock"]]
    lists = TableFolder(spark, tables).read("watchlists").where(F.size("symbols") > 0)
    # One row per tick, stored because every micro-batch looks its ticks up.
    ticks = (poll_grid_of(lists, feeds).groupBy("poll_ts").agg(F.count_distinct("feed").alias("feeds"))
             .where(F.col("feeds") == len(pair)).select("poll_ts"))
    ticks.write.mode("append").parquet(f"{root}/common-ticks")
    src = (_source(spark, tables, None, topic_path, max_files_per_trigger)
           .where(F.col("topic").isin([f.topic for f in pair])))
    alerts = _run(spark, monitors.start_feed_outages(
        src, pair, spark.read.schema(ticks.schema).parquet(f"{root}/common-ticks"), f"{root}/result",
        f"{root}/checkpoint", trigger or CATCH_UP), root)
    return alerts.where(F.col("silent_feed").isNotNull())
