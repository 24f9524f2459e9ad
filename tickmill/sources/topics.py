"""Topics in the broker's seven-column envelope.

Two kinds of source carry the same envelope:

* a Kafka topic (`format("kafka")`), read from the earliest retained offset;
* a Parquet export of topics, read with the fixed envelope schema (never inferred), as a batch
  or as a file stream.

An export may hold a message more than once (the same topic, partition and offset); such rows
are copies, and `distinct_messages` keeps one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return envelopes.dropDuplicates(MESSAGE_ID)


def read_topic_export(spark: SparkSession, path: str, topic: str | None = None,
                      distinct: bool = True) -> DataFrame:
    """Batch-read a Parquet topic export with the fixed envelope schema."""
    df = spark.read.schema(ENVELOPE).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return distinct_messages(df) if distinct else df


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet rows; `path` is a folder, whose new files arrive later, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_topic_export(spark: SparkSession, path: str, topic: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet topic export; `path` is a folder of files or a single file.

    New files in the folder arrive as new micro-batches, like new offsets of a topic.
    """
    df = stream_parquet(spark, path, ENVELOPE, max_files_per_trigger)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def _is_dir(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isdir(local)


def kafka_options(bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None, **extra: str) -> dict[str, str]:
    """Options that read one topic from its earliest retained offset.

    `max_offsets_per_trigger` bounds a micro-batch (the first batch would otherwise be the whole
    backlog); `min_partitions` splits a few busy topic partitions over more tasks.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": "earliest", **extra}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Batch-read Kafka; Spark returns the seven envelope columns."""
    return spark.read.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def stream_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream Kafka from the earliest offset, as the ingest job does."""
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def publish_to_export(messages: DataFrame, path: str, topic: str) -> None:
    """Append unkeyed messages (`value` binary, `timestamp`) to a Parquet topic export.

    A file export has no broker to hand out offsets, so this publish numbers its messages in
    partition 0, after the topic's highest offset there.  They are numbered by minute, and inside
    a minute by a hash of the message, so no task gets all messages of a busy time.
    """
    _enveloped(messages, topic, _last_offset(messages.sparkSession, path, topic)) \
        .write.mode("append").parquet(path)


def publish_batch_to_export(messages: DataFrame, path: str, topic: str, batch_id: int) -> None:
    """Publish a stream's micro-batch to an export of its own, so that a replay publishes nothing new.

    Offsets continue after those of earlier batches.  A replayed batch writes the same messages under the
    same offsets again, which readers of an export count once.
    """
    earlier = F.col("batch") < batch_id
    _enveloped(messages, topic, _last_offset(messages.sparkSession, path, topic, earlier)) \
        .write.mode("append").parquet(f"{path}/batch={batch_id}")


def _last_offset(spark: SparkSession, path: str, topic: str, where=True) -> int | None:
    from tickmill.sources.price_tables import read_if_present

    stored = read_if_present(spark, path)
    return None if stored is None else stored.where(
        F.lit(where) & (F.col("topic") == topic) & (F.col("partition") == 0)).agg(
        F.max("offset")).first()[0]


def _enveloped(messages: DataFrame, topic: str, last: int | None) -> DataFrame:
    """Messages in the broker's envelope, with the offsets that follow `last`."""
    from tickmill.operators.ids import dense_numbering

    minute = F.floor(F.unix_seconds(F.col("timestamp").cast("timestamp")) / 60)
    numbered = dense_numbering(messages.select("value", "timestamp"),
                               [minute, F.pmod(F.xxhash64("value"), F.lit(64))],
                               ["timestamp", "value"], start=-1 if last is None else last,
                               name="offset")
    return numbered.select(F.lit(None).cast("binary").alias("key"), "value",
                           F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset",
                           F.col("timestamp").cast("timestamp").alias("timestamp"),
                           F.lit(0).alias("timestampType"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write unkeyed messages to a Kafka topic; returns once the write has completed."""
    (messages.select("value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
