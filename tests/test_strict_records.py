"""Records that are read only when they are what they claim to be, and prices without script code."""

from __future__ import annotations

import datetime as dt
import shutil

from tickmill.operators.crawl import scrape_records
from tickmill.feeds import feeds_from
from tickmill.plans import topic_jobs
from tickmill.sources.topics import ENVELOPE

NOON = dt.datetime(2026, 2, 3, 12)


def topic_folder(spark, sf0001, tmp_path, messages: list[tuple[str, str]]) -> str:
    """A table folder with the given (topic, payload) messages, made up for the test."""
    shutil.copy(f"{sf0001}/feed_config.parquet", tmp_path)
    rows = [(None, value.encode(), topic, 0, i, NOON, 0) for i, (topic, value) in enumerate(messages)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(tmp_path / "topic_messages.parquet"))
    return str(tmp_path)


def test_a_string_with_more_than_one_object_is_no_record(spark, sf0001, tmp_path):
    element = r'"{\"coin_name\":\"held\",\"current_price\":1} and more"'
    two = r'"{\"coin_name\":\"a\",\"current_price\":1} {\"coin_name\":\"b\"}"'
    nested = r'{"coin_name":"x","current_price":2,"more":{"a":"}"}}'
    held = r'" {\"coin_name\":\"y\",\"current_price\":3,\"m\":{}} "'
    tables = topic_folder(spark, sf0001, tmp_path,
                          [("coin_quotes", f"[{element}, {two}, {nested}, {held}]")])
    rows = topic_jobs.coin_topic_ingest(spark, tables).orderBy("pos").collect()
    assert [(r.coin, r.price) for r in rows] == [(None, None), (None, None), ("x", 2.0), ("y", 3.0)]
    assert [r.reason for r in topic_jobs.message_quarantine(spark, tables).collect()] == ["bad_element"]


def test_bare_words_are_numbers_in_names_and_in_misrouted_records(spark, sf0001, tmp_path):
    tables = topic_folder(spark, sf0001, tmp_path, [
        ("coin_quotes", '[{"coin_name": {"x": NaN, "y": "NaN"}, "current_price": 1}]'),
        ("coin_quotes", '[{"stock_name": "A", "current_price": NaN, "previous_close": 1}]'),
        ("stock_quotes", '[{"coin_name": "A", "current_price": -Infinity}, 7]')])
    rows = topic_jobs.coin_topic_ingest(spark, tables).orderBy("offset").collect()
    assert rows[0].coin == '{"x":NaN,"y":"NaN"}'
    found = {r.offset: (r.expected_feed, r.records)
             for r in topic_jobs.misrouted_messages(spark, tables).collect()}
    assert found == {1: ("stock", 1), 2: ("coin", 1)}
    reasons = {r.offset: r.reason for r in topic_jobs.message_quarantine(spark, tables).collect()}
    assert reasons == {1: "wrong_feed", 2: "wrong_feed"}


def test_a_poll_with_a_script_inside_its_price_is_complete(spark, sf0001):
    feeds = feeds_from(spark, sf0001)
    page = '<b class="price-now">$5<script>var a = "<i>1</i>";</script>.5</b>'
    pages = spark.createDataFrame(
        [(1, 1, 0, feeds["coin"].base_url + "velmora", NOON, NOON, 200, page)],
        "fetch_id long, list_id long, pos int, url string, poll_ts timestamp, fetched_at timestamp, "
        "http_status int, html string")
    lists = spark.createDataFrame([(1, "coin", ["velmora"])],
                                  "list_id long, feed string, symbols array<string>")
    rows = scrape_records(lists, pages, feeds["coin"], feeds).collect()
    assert [(r.coin_name, r.current_price) for r in rows] == [("velmora", 5.5)]
