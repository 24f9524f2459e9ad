"""Streaming jobs: restarts, replays and failures, and stream results equal to batch rules."""

from __future__ import annotations

import json
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from brute import ingest_rows
from helpers import assert_same_rows, rows_of, spark_rows
from pyspark.sql import functions as F
from tickmill.plans import stream_jobs, table_jobs
from tickmill.sources.topics import ENVELOPE

PARTS = 4


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def export(tables):
    return pq.read_table(f"{tables}/topic_messages.parquet")


@pytest.fixture(scope="module")
def messages(export):
    return export.to_pandas()


def _split(export: pa.Table, parts: int) -> list[pa.Table]:
    """The export in `parts` chunks of rows, in stored order (copies may land in two chunks)."""
    size = -(-export.num_rows // parts)
    return [export.slice(i * size, size) for i in range(parts) if i * size < export.num_rows]


def _write_chunks(folder: str, chunks: list[pa.Table], start: int = 0) -> None:
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


def _staged_runs(run, export: pa.Table):
    """Run `run(topic_dir)` on half of the chunks, then again after the rest arrive."""
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _split(export, PARTS)
    _write_chunks(topic, chunks[: PARTS // 2])
    run(topic)
    _write_chunks(topic, chunks[PARTS // 2:], PARTS // 2)
    return run(topic)


def test_coin_stream_restarts_load_each_message_once(spark, tables, messages, export):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = _staged_runs(lambda topic: table_jobs.stream_feed_to_table(
        spark, tables, "coin", root=root, topic_path=topic, max_files_per_trigger=1), export)
    base = spark.read.parquet(f"{tables}/coin_records.parquet")
    base_max = base.agg(F.max("id")).first()[0]
    result = table.read()
    old = result.where(F.col("id") <= base_max)
    assert_same_rows(spark_rows(old), spark_rows(base.select(*result.columns)), "old rows")
    new = result.where(F.col("id") > base_max)
    want = ingest_rows(messages, "coin_quotes", "coin_name", ["current_price"])
    assert new.count() == len(want)
    assert new.select("id").distinct().count() == len(want)
    expected = spark.createDataFrame(
        [(w["name"], w["current_price"], w["timestamp"]) for w in want],
        "coin string, price float, date timestamp")
    expected = table_jobs.conform_to_table(expected, table.feed)
    got = new.select("coin", "price", "date")
    assert_same_rows(spark_rows(got), spark_rows(expected.select("coin", "price", "date")),
                     "new rows")


def test_backfill_after_stream_and_twice_adds_nothing(spark, tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table_jobs.run_feed_streams(spark, tables, root)
    counts = {n: t.read().count() for n, t in table_jobs.price_tables(spark, tables, root).items()}
    assert table_jobs.backfill_from_topic(spark, tables, root).count() == 0
    assert table_jobs.backfill_from_topic(spark, tables, root).count() == 0
    after = {n: t.read().count() for n, t in table_jobs.price_tables(spark, tables, root).items()}
    assert after == counts


def test_backfill_twice_then_ids_continue(spark, tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = table_jobs.backfill_from_topic(spark, tables, root)
    n = first.count()
    assert n > 0
    assert table_jobs.backfill_from_topic(spark, tables, root).count() == 0
    for name, table in table_jobs.price_tables(spark, tables, root).items():
        rows = table.read()
        assert rows.count() == rows.select("id").distinct().count()


def test_crawl_backfill_rerun_adds_nothing(spark, tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert table_jobs.backfill_from_crawl(spark, tables, root).count() > 0
    assert table_jobs.backfill_from_crawl(spark, tables, root).count() == 0


# -- monitors equal their batch statements ------------------------------------------------------

def _coin_rows(messages):
    rows = pd.DataFrame(ingest_rows(messages, "coin_quotes", "coin_name", ["current_price"]))
    return rows.rename(columns={"name": "coin", "current_price": "price"})


def _priced(rows):
    return rows[rows["coin"].notna() & rows["price"].notna() & ~rows["price"].isna()]


def _run_monitor(spark, tables, export, job):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return _staged_runs(lambda topic: job(spark, tables, root=root, topic_path=topic,
                                          max_files_per_trigger=1), export)


def test_stream_latest_price(spark, tables, messages, export):
    got = _run_monitor(spark, tables, export, stream_jobs.stream_latest_price)
    rows = _priced(_coin_rows(messages)).sort_values(["timestamp", "partition", "offset", "pos"])
    last = rows.groupby("coin").tail(1)
    want = [{"coin": r.coin, "price": r.price, "date": r.timestamp} for r in last.itertuples()]
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "latest price")


def test_stream_hourly_bars(spark, tables, messages, export):
    got = _run_monitor(spark, tables, export, stream_jobs.stream_hourly_bars)
    rows = _priced(_coin_rows(messages)).sort_values(["timestamp", "partition", "offset", "pos"])
    rows = rows.assign(hour=rows["timestamp"].dt.floor("h"))
    want = []
    for (coin, hour), g in rows.groupby(["coin", "hour"]):
        want.append({"coin": coin, "hour": hour, "open": g["price"].iloc[0],
                     "high": g["price"].max(), "low": g["price"].min(),
                     "close": g["price"].iloc[-1], "n": len(g)})
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "hourly bars")


def test_stream_spike_alerts(spark, tables, messages, export):
    got = _run_monitor(spark, tables, export, stream_jobs.stream_spike_alerts)
    rows = _priced(_coin_rows(messages))
    rows = rows[(rows["price"] > 0) & np.isfinite(rows["price"])]
    rows = rows.sort_values(["coin", "timestamp", "partition", "offset", "pos"])
    want = []
    for coin, g in rows.groupby("coin"):
        prev = None
        for r in g.itertuples():
            if prev is not None:
                ratio = r.price / prev.price
                if ratio > 1.2 or ratio < 1 / 1.2:
                    want.append({"coin": coin, "date": r.timestamp, "partition": r.partition,
                                 "offset": r.offset, "pos": r.pos, "price": r.price,
                                 "prev_date": prev.timestamp, "prev_price": prev.price,
                                 "ratio": ratio})
            prev = r
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "spike alerts")


def test_stream_gap_alerts(spark, tables, messages, export):
    got = _run_monitor(spark, tables, export, stream_jobs.stream_gap_alerts)
    rows = _coin_rows(messages)
    rows = rows[rows["coin"].notna()][["coin", "timestamp"]].drop_duplicates()
    want = []
    for coin, g in rows.sort_values("timestamp").groupby("coin"):
        ts = list(g["timestamp"])
        for a, b in zip(ts, ts[1:]):
            minutes = (b - a).total_seconds() / 60
            if minutes > 15:
                want.append({"coin": coin, "gap_start": a, "gap_end": b, "minutes": minutes})
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "gap alerts")


def _readable(value):
    if value is None:
        return None
    try:
        arr = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return None
    return arr if isinstance(arr, list) else None


def test_stream_poll_counts(spark, tables, messages, export):
    got = _run_monitor(spark, tables, export, stream_jobs.stream_poll_counts)
    msgs = messages.drop_duplicates(["topic", "partition", "offset"])
    acc = {}
    for r in msgs.itertuples():
        key = (r.topic, r.timestamp.floor("5min"))
        arr = _readable(r.value)
        m, u, n = acc.get(key, (0, 0, 0))
        acc[key] = (m + 1, u + (arr is None), n + (len(arr) if arr is not None else 0))
    want = [{"topic": t, "window_start": w, "messages": m, "unreadable": u, "records": n}
            for (t, w), (m, u, n) in acc.items()]
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "poll counts")


def test_stream_message_dedup(spark, tables, messages, export):
    got = _run_monitor(spark, tables, export, stream_jobs.stream_message_dedup)
    msgs = messages.drop_duplicates(["topic", "partition", "offset"])
    want, groups = [], {}
    for r in msgs.sort_values(["partition", "offset"]).itertuples():
        if r.value is None:
            want.append(r)
            continue
        groups.setdefault((r.topic, bytes(r.value), r.timestamp), r)
    want += list(groups.values())
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    expected = rows_of([{c: getattr(r, c) for c in cols} for r in want], cols)
    assert_same_rows(spark_rows(got.select(*cols)), expected, "message dedup")



def test_quarantine_stream_splits_every_coin_message(spark, tables, messages):
    from tickmill.plans import topic_jobs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quarantined = table_jobs.coin_stream_with_quarantine(spark, tables, root=root)
    expected = topic_jobs.message_quarantine(spark, tables).where(F.col("topic") == "coin_quotes")
    assert_same_rows(spark_rows(quarantined), spark_rows(expected), "quarantine table")
    bad = {(r["partition"], r["offset"]) for r in expected.collect()}
    good = messages[messages["topic"] == "coin_quotes"]
    good = good[[(p, o) not in bad for p, o in zip(good["partition"], good["offset"])]]
    want = ingest_rows(good, "coin_quotes", "coin_name", ["current_price"])
    table = table_jobs.price_tables(spark, tables, root)["coin"]
    base_max = spark.read.parquet(f"{tables}/coin_records.parquet").agg(F.max("id")).first()[0]
    new = table.read().where(F.col("id") > base_max)
    assert new.count() == len(want)
    assert new.where(F.col("coin").isNull() | F.col("price").isNull()).count() == 0


def test_compaction_keeps_rows_and_ids(spark, tables, export):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = _staged_runs(lambda topic: table_jobs.stream_feed_to_table(
        spark, tables, "coin", root=root, topic_path=topic, max_files_per_trigger=1), export)
    before = spark_rows(table.read())

    def loaded_messages():
        return spark_rows(table.loaded().select("source", "part", F.explode(F.sequence("first", "last"))
                                                .alias("seq")))

    ledger_before = loaded_messages()
    appended = [c for c in table.commits() if c["kind"] == "append" and c["rows"]]
    assert len(appended) >= 2
    assert table.compact() is not None
    assert spark_rows(table.read()) == before
    # The batch ledgers are now one folder holding the same messages.
    assert len(table._ledger_entries()) == 1
    assert loaded_messages() == ledger_before
    # Few offsets of a topic are missing, so few ranges hold all of its messages.
    assert table.loaded().count() < len(ledger_before) / 5
    reopened = table_jobs.price_tables(spark, tables, root)["coin"]
    assert spark_rows(reopened.read()) == before
    assert reopened.compact() is None
    # The ledger still knows every coin message after compaction: a backfill adds no coin rows
    # (the stock topic was never streamed here, so its rows are loaded now).
    added = table_jobs.backfill_from_topic(spark, tables, root)
    assert added.where(F.col("feed") == "coin").count() == 0
    assert added.where(F.col("feed") == "stock").count() > 0


def test_changelog_snapshots_keep_the_newest_version(spark):
    from pyspark.sql.types import StructType
    from tickmill.streaming.monitors import Changelog
    schema = StructType.fromDDL("coin string, price double")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = Changelog(spark, f"{root}/latest", ["coin"], schema, snapshot_every=2)
    batches = [[("a", 1.0), ("b", 2.0)], [("a", 3.0)], [("c", 4.0), ("b", 5.0)], [("a", 6.0)],
               [("d", 7.0)]]
    newest = {}
    for batch_id, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, schema), batch_id)
        newest.update(dict(rows))
        assert sorted(tuple(r) for r in log.read().collect()) == sorted(newest.items())
    # Snapshots after batches 1 and 3; the read starts from the newer one.
    assert log._latest_snapshot()["upto"] == 3
    # A replayed batch writes the same versions again and changes nothing.
    log.write_batch(spark.createDataFrame(batches[4], schema), 4)
    assert sorted(tuple(r) for r in log.read().collect()) == sorted(newest.items())
    # A snapshot without its pointer (a crash before the pointer) is never read.
    log._newest(4).write.parquet(f"{log.snapshot_dir}/orphan")
    assert log._latest_snapshot()["upto"] == 3
    assert sorted(tuple(r) for r in log.read().collect()) == sorted(newest.items())


def test_feed_outages_after_a_restart_and_late_messages(spark, tables, messages, export):
    """Alerts equal a plain count, and a late message withdraws one."""
    from collections import Counter

    from tickmill.plans import schedule_jobs
    grid, sent = {}, Counter()
    lists = {r.list_id for r in spark.read.parquet(f"{tables}/watchlists.parquet").collect() if r.symbols}
    for r in schedule_jobs.poll_grid(spark, tables).collect():
        if r.list_id in lists:
            grid.setdefault(r.poll_ts, set()).add(r.feed)
    for topic, _, _, at in {(m.topic, m.partition, m.offset, m.timestamp) for m in messages.itertuples()}:
        sent[topic[:-len("_quotes")], at.floor("5min").tz_localize(None).to_pydatetime()] += 1
    expected = []
    for tick, due in grid.items():
        quiet = [f for f in ("coin", "stock") if not sent[f, tick]]
        if len(due) == 2 and len(quiet) == 1:
            expected.append((tick, quiet[0], max(sent["coin", tick], sent["stock", tick])))
    root, topic = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def run():
        return {tuple(r) for r in stream_jobs.stream_feed_outages(
            spark, tables, root=root, topic_path=topic, max_files_per_trigger=1).collect()}

    _write_chunks(topic, _split(export, 2)[:1])
    run()
    _write_chunks(topic, _split(export, 2)[1:], 1)
    assert run() == set(expected)
    # A late coin message, made up for the test, withdraws one alert.
    tick = next(tick for tick, silent, _ in expected if silent == "coin")
    late = [(None, b"[]", "coin_quotes", 99, 0, tick, 0)]
    spark.createDataFrame(late, ENVELOPE).write.mode("append").parquet(topic)
    assert run() == {alert for alert in expected if alert[0] != tick}
