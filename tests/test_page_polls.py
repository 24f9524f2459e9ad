"""Polls assembled on a stream of pages, against the same rules in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random

from tickmill.feeds import feeds_from
from tickmill.sources.topics import read_topic_export, stream_parquet
from tickmill.streaming.page_polls import PollAssembly

START = dt.datetime(2026, 2, 3, 14)
LISTS = {1: ["velmora", "b", "b"], 2: ["c"], 3: []}
PAGES = ("fetch_id long, list_id long, pos int, url string, poll_ts timestamp, fetched_at timestamp, "
         "http_status int, html string")


def made_up_pages(base_url: str) -> list[tuple]:
    """Invented fetches of 20 polls: some fail, some are repeated, some come after the next poll."""
    pick, rows = random.Random(5), []
    for tick in range(10):
        poll = START + dt.timedelta(minutes=5 * tick)
        for list_id in (1, 2):
            for pos, symbol in enumerate(LISTS[list_id]):
                for _ in range(pick.choice([1, 1, 2, 3])):
                    at = poll + dt.timedelta(seconds=pick.choice([1, 20, 20, 150, 299, 300, 400]))
                    status = pick.choice([200, 200, 200, 503])
                    price = pick.choice(["$1,5%02d.5" % pick.randrange(100), "$7", "N/A"]
                                        if pick.random() < 0.2 else ["$%d" % pick.randrange(9)])
                    rows.append((len(rows), list_id, pos, base_url + symbol, poll, at, status,
                                 f'<i class="price-now">{price}</i>' if status == 200 else None))
    return rows + rows[::7]


def expected_polls(rows: list[tuple]) -> dict[tuple, dict[int, tuple]]:
    """Of every poll, the first valid page per position: (fetched_at, fetch_id, price)."""
    polls = {}
    for fetch_id, list_id, pos, _, poll, at, status, html in sorted(rows, key=lambda r: (r[5], r[0])):
        taken = polls.setdefault((list_id, poll), {})
        text = html and html[len('<i class="price-now">$'):-4].replace(",", "")
        if status == 200 and at < poll + dt.timedelta(minutes=5) and text != "/A":
            taken.setdefault(pos, (at, fetch_id, float(text)))
    return polls


def test_polls_equal_plain_rules_in_any_order_and_after_restarts(spark, sf0001, scratch):
    feeds = {"coin": feeds_from(spark, sf0001)["coin"]}
    lists = spark.createDataFrame([(i, "coin", s) for i, s in LISTS.items()],
                                  "list_id long, feed string, symbols array<string>")
    rows = made_up_pages(feeds["coin"].base_url)
    polls = expected_polls(rows)
    random.Random(6).shuffle(rows)

    def run(arrived: list[tuple], until: dt.datetime | None = None) -> PollAssembly:
        """A new process that goes on with what the last one left."""
        if arrived:
            spark.createDataFrame(arrived, PAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/pages")
        assembly = PollAssembly(spark, lists, feeds, f"{scratch}/polls", "2 hours")
        if until:
            assembly.advance(until)
        pages = stream_parquet(spark, f"{scratch}/pages", spark.read.parquet(f"{scratch}/pages").schema)
        assembly.start(pages, {"availableNow": True}).awaitTermination()
        return assembly

    assert run(rows[:40]).published().count() == 0
    run(rows[40:])
    half = START + dt.timedelta(minutes=25)
    early = run([], half)
    assert {r.poll_ts for r in early.published().collect()} <= {p for _, p in polls if p < half}
    end = run(rows[:5], START + dt.timedelta(days=1))

    whole = {k: v for k, v in polls.items() if len(v) == len(LISTS[k[0]])}
    assert 3 < len(whole) < len(polls) - 3
    found = {(r.list_id, r.poll_ts, r.pos): (r.name, r.numbers[0], r.completed_at)
             for r in end.published().collect()}
    assert found == {(i, poll, pos): (LISTS[i][pos], price, max(t[0] for t in v.values()))
                     for (i, poll), v in whole.items() for pos, (_, _, price) in v.items()}
    assert {(r.list_id, r.poll_ts): r.missing for r in end.given_up().collect()} == {
        (i, poll): [pos for pos in range(len(LISTS[i])) if pos not in v]
        for (i, poll), v in polls.items() if (i, poll) not in whole}

    messages = read_topic_export(spark, end.topics, feeds["coin"].topic).collect()
    assert sorted(m.offset for m in messages) == list(range(len(whole)))
    sent = sorted((m.timestamp, json.dumps(json.loads(bytes(m.value)))) for m in messages)
    assert sent == sorted((max(t[0] for t in v.values()), json.dumps(
        [{"coin_name": LISTS[i][pos], "current_price": v[pos][2]} for pos in sorted(v)]))
        for (i, _), v in whole.items())


def test_a_replayed_batch_publishes_nothing_new(spark, sf0001, scratch):
    feeds = {"coin": feeds_from(spark, sf0001)["coin"]}
    lists = spark.createDataFrame([(2, "coin", ["c"])], "list_id long, feed string, symbols array<string>")
    assembly = PollAssembly(spark, lists, feeds, scratch)
    page = {"pos": 0, "fetched_at": START, "fetch_id": 1, "name": "c", "numbers": [1.5]}
    batch = spark.createDataFrame([(2, START, [page])], assembly._stored().schema)
    for _ in range(2):
        assembly._write(batch, 0)
    assembly._write(batch.withColumn("poll_ts", batch.poll_ts + dt.timedelta(minutes=5)), 1)
    assert assembly.published().count() == 2
    assert sorted(m.offset for m in read_topic_export(spark, assembly.topics).collect()) == [0, 1]


def test_open_polls_are_kept_as_rows_of_an_aggregation(spark, sf0001, scratch):
    """Polls would each cost several calls of a Python worker if they kept a state of their own."""
    feeds = {"coin": feeds_from(spark, sf0001)["coin"]}
    lists = spark.createDataFrame([(i, "coin", s) for i, s in LISTS.items()],
                                  "list_id long, feed string, symbols array<string>")
    rows = made_up_pages(feeds["coin"].base_url)
    spark.createDataFrame(rows, PAGES).write.parquet(f"{scratch}/pages")
    pages = stream_parquet(spark, f"{scratch}/pages", spark.read.parquet(f"{scratch}/pages").schema)
    query = PollAssembly(spark, lists, feeds, f"{scratch}/polls", "2 hours").start(pages, {"availableNow": True})
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["operatorName"] == "stateStoreSave"
    assert state["numRowsTotal"] == len({(r[1], r[2], r[4]) for r in rows})
