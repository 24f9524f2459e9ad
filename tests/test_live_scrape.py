"""Polls answered by a small archive that is made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from tickmill.feeds import feeds_from
from tickmill.plans.live_scrape import live_scrape_to_topic, scrape_polls, web_fetcher

PAGES = ("fetch_id long, list_id long, pos int, poll_ts timestamp, url string, fetched_at timestamp, "
         "http_status int, html string")
LISTS = ("list_id long, feed string, symbols array<string>, created_at timestamp, "
         "retired_at timestamp")


def test_failed_polls_are_tried_once_more_as_a_whole(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/feed_config.parquet").write.parquet(f"{scratch}/feed_config.parquet")
    coin = feeds_from(spark, scratch)["coin"]
    css = next(f.css_class for f in coin.fields if f.name == "current_price")
    start = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
    polls = [start + dt.timedelta(minutes=5 * i) for i in range(4)]
    spark.createDataFrame([(1, "coin", ["a", "b"], start, polls[-1] + dt.timedelta(minutes=5)),
                           (2, "coin", [], start, None)], LISTS).write.parquet(f"{scratch}/watchlists.parquet")
    rows = []

    def answer(poll, pos, price, status=200):
        at = polls[poll] + dt.timedelta(seconds=len(rows))
        rows.append((len(rows), 1, pos, polls[poll], coin.base_url + "ab"[pos], at, status,
                     f'<i class="{css}">{price}</i>'))

    answer(0, 0, "$1"), answer(0, 1, "$2")                      # succeeds at once
    answer(1, 0, "$3"), answer(1, 1, "$4", 500), answer(1, 1, "$5")  # succeeds at the second try
    answer(2, 0, "$6"), answer(2, 0, "?"), answer(2, 1, "?"), answer(2, 1, "$7")  # never both at once
    answer(3, 0, "$8")                                          # one page is missing
    spark.createDataFrame(rows, PAGES).write.parquet(f"{scratch}/quote_pages.parquet")
    for run in (1, 2):
        got = live_scrape_to_topic(spark, scratch, topics=f"{scratch}/topics").collect()
        assert sorted((polls.index(r.poll_ts.replace(tzinfo=dt.timezone.utc)), r.pos, r.attempt, r.name,
                       r.current_price) for r in got) == [
            (0, 0, 1, "a", 1.0), (0, 1, 1, "b", 2.0), (1, 0, 2, "a", 3.0), (1, 1, 2, "b", 5.0)]
        sent = spark.read.parquet(f"{scratch}/topics").collect()
        assert sorted(r.offset for r in sent) == list(range(2 * run))
    assert {tuple(x["coin_name"] for x in json.loads(r.value)) for r in sent} == {("a", "b")}


def test_polls_answered_by_a_given_function(spark, sf0001):
    coin = feeds_from(spark, sf0001)["coin"]
    css = next(f.css_class for f in coin.fields if f.name == "current_price")

    def get(url):
        return (200, f'<i class="{css}">$5</i>', None) if url.endswith("/up") else (None, None, "timed out")

    at = dt.datetime(2026, 2, 3)
    rows = [(1, at, 0, "up", "x/up", 1), (2, at, 0, "up", "x/up", 2), (2, at, 1, "down", "x/down", 2)]
    requests = spark.createDataFrame(
        rows, "list_id long, poll_ts timestamp, pos int, symbol string, url string, n_symbols int")
    got = scrape_polls(requests, coin, web_fetcher(get)(coin)).collect()
    assert [(r.list_id, r.attempt, r.coin_name, r.current_price) for r in got] == [(1, 1, "up", 5.0)]
