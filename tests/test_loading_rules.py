"""What loads and what doesn't: new checkpoints, repeated publishes, absent tables, strict parsing.

The messages and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmill.feeds import feeds_from
from tickmill.functions.json_messages import (element_kind, element_text, parse_record,
                                              split_elements, split_variants)
from tickmill.functions.numbers import currency_to_number, plain_number
from tickmill.operators.crawl import latest_fetch, scrape_records
from tickmill.operators.ids import assign_serial_ids
from tickmill.plans import table_jobs
from tickmill.session import keep_last_of_repeated_keys
from tickmill.sources.price_tables import PriceTable
from tickmill.sources.topics import publish_to_export, read_topic_export, stream_topic_export

NOON = dt.datetime(2026, 2, 2, 12, 0)


def publish(spark, path: str, topic: str, names: list[str], at: dt.datetime = NOON) -> None:
    key = "coin_name" if topic.startswith("coin") else "stock_name"
    rows = [(json.dumps([{key: n, "current_price": 1.5}]).encode(), at) for n in names]
    publish_to_export(spark.createDataFrame(rows, "value binary, timestamp timestamp"), path, topic)


def test_a_new_checkpoint_loads_exactly_the_new_message(spark, sf0001, scratch):
    feed = feeds_from(spark, sf0001)["coin"]
    topic, table = f"{scratch}/topic", PriceTable(spark, feed, f"{scratch}/tables")
    for turn, names in enumerate([["a", "b"], ["c"]]):
        publish(spark, topic, feed.topic, names)
        table_jobs.stream_topics(spark, [feed], {"coin": stream_topic_export(spark, topic, feed.topic)},
                                 {"coin": table}, f"{scratch}/checkpoint-{turn}", {"availableNow": True})
        assert table.row_count() == 2 + turn
    assert sorted((r.id, r.coin) for r in table.read().collect())[2] == (3, "c")


def test_every_publish_is_read_back(spark, scratch):
    publish(spark, scratch + "/t", "coin_quotes", ["a", "b", "b2"])
    publish(spark, scratch + "/t", "coin_quotes", ["c"])
    publish(spark, scratch + "/t", "stock_quotes", ["d"])
    rows = read_topic_export(spark, scratch + "/t").collect()
    assert sorted(r.offset for r in rows if r.topic == "coin_quotes") == [0, 1, 2, 3]
    assert sorted(json.loads(bytes(r.value))[0].get("coin_name", "d") for r in rows) == [
        "a", "b", "b2", "c", "d"]


def test_absent_tables_are_created_once(spark, sf0001, scratch):
    feed = feeds_from(spark, sf0001)["stock"]
    for _ in range(2):
        table = PriceTable(spark, feed, scratch, base=f"{scratch}/no-such.parquet")
        table.ensure()
        assert table.read().schema.names == feed.table_schema().names
        assert (table.read().count(), table.row_count(), len(table.commits())) == (0, 0, 1)


@pytest.mark.parametrize("text, expected", [
    ("[1]", ["1"]), ('[[1],{"a":[2]}]', ["[1]", '{"a":[2]}']), ("[]", []),
    ('[1],"m":[2]', None), ("[1]} junk", None), ("[1]] junk", None), ("[1],[2]", None),
    ("[1", None), ('{"a":[1]}', None)])
def test_only_one_json_array_has_elements(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(split_elements("t")).first()[0]
    assert got == expected


# Made-up elements for the test: the element, what kind it is, and the price read from it.
WORDS = [
    ('{"coin_name": "a", "current_price": NaN}', "object", "nan"),
    ('{"coin_name": "a", "current_price": "NaN"}', "object", None),
    ('{"coin_name": "NaN", "current_price": "Infinity"}', "object", None),
    ('{"coin_name": "a", "current_price": -Infinity}', "object", "-inf"),
    ('{"coin_name": "a", "current_price": 1, "current_price": 2}', "object", "2.0"),
    (json.dumps('{"coin_name": "a", "current_price": "NaN"}'), "string", None),
    (json.dumps('{"coin_name": "a", "current_price": NaN}'), "string", "nan"),
    ("NaN", "number", None), ('"NaN"', "string", None),
]


def test_bare_words_are_numbers_and_quoted_ones_text(spark):
    keep_last_of_repeated_keys(spark)
    text = spark.createDataFrame([(f"[{', '.join(w for w, _, _ in WORDS)}]",)], "t string")
    variants = text.select(F.posexplode(split_variants("t")).alias("pos", "v")).select(
        "pos", element_kind("v").alias("kind"), element_text("v").alias("element"))
    for row in variants.collect():
        word, kind, _ = WORDS[row["pos"]]
        value = json.loads(word)
        assert row["kind"] == kind
        got = row["element"] if kind == "string" else json.loads(row["element"])
        assert repr(got) == repr(value)
    schema = StructType().add("coin_name", "string").add("current_price", "float")
    records = text.select(F.posexplode(split_elements("t")).alias("pos", "e")).select(
        "pos", parse_record("e", schema).alias("r"))
    for row in records.collect():
        price = row["r"]["current_price"]
        assert (None if price is None else repr(price)) == WORDS[row["pos"]][2], WORDS[row["pos"]]
        assert row["pos"] != 2 or row["r"]["coin_name"] == "NaN"


def test_line_breaks_are_no_part_of_a_price(spark):
    rows = [("$5\n",), ("5$\n",), ("5\r\n",), ("$5",), ("5\n",)]
    got = spark.createDataFrame(rows, "t string").select(currency_to_number("t"), plain_number("t"))
    assert [tuple(r) for r in got.collect()] == [
        (None, None), (None, None), (None, 5.0), (5.0, None), (None, 5.0)]


def test_serial_ids_follow_the_order(spark):
    rows = [(p, o, s) for p in (0, 1, 3) for o in (0, 5, 9000, 20000) for s in range(3)]
    ids = assign_serial_ids(spark.createDataFrame(rows, "partition int, offset long, pos int")
                            .repartition(5), 100)
    assert sorted(tuple(r) for r in ids.collect()) == [
        (*row, i) for i, row in enumerate(rows, start=101)]


def test_page_bodies_are_never_shuffled_or_sorted(spark, sf0001):
    feeds = feeds_from(spark, sf0001)
    pages = spark.read.parquet(f"{sf0001}/quote_pages.parquet")
    lists = spark.read.parquet(f"{sf0001}/watchlists.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for df in (latest_fetch(pages), scrape_records(lists, pages, feeds["coin"], feeds)):
            plan = df.select(F.struct("*"))._jdf.queryExecution().explainString(
                spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            moved = [part for part in plan.split("\n\n")
                     if part.lstrip().startswith("(") and (") Exchange" in part or ") Sort" in part)]
            assert moved and not any("html" in part for part in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
