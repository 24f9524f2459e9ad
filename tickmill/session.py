"""Session settings the library relies on.

All times in the quote tables are UTC.  Hour, weekday and timestamp_ntz conversions follow the
session time zone, so jobs pin it to UTC before building plans.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints that cut lineage inside a job are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication and aggregation state can be large; keep it on disk.
    STATE_STORE: ROCKSDB,
}


def build_session(app_name: str = "tickmill", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; quote times are stored and compared in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, the only store for state of one's own."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def keep_last_of_repeated_keys(spark: SparkSession) -> SparkSession:
    """Read JSON objects that repeat a key with its last value instead of rejecting them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Jobs that keep state between runs (stream checkpoints, written tables) put it under this
    folder so that every executor, and a restarted driver, sees the same files.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no other executors; a fresh local folder serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach")
    return path.rstrip("/")
