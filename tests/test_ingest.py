"""Topic ingest against a plain-Python statement of its rules, and payload edge cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from brute import ingest_rows
from helpers import assert_same_rows, rows_of, spark_rows

from tickmill.feeds import Feed, PageField
from tickmill.operators.ingest import ingest
from tickmill.plans import topic_jobs
from tickmill.sources.topics import ENVELOPE


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coin_ingest_matches_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    msgs = pd.read_parquet(f"{tables}/topic_messages.parquet")
    want = ingest_rows(msgs, "coin_quotes", "coin_name", ["current_price"])
    got = topic_jobs.coin_topic_ingest(spark, tables)
    cols = ["partition", "offset", "pos", "coin", "price", "date"]
    expected = rows_of([{"partition": w["partition"], "offset": w["offset"], "pos": w["pos"],
                         "coin": w["name"], "price": w["current_price"], "date": w["timestamp"]}
                        for w in want], cols)
    assert_same_rows(spark_rows(got.select(*cols)), expected, "coin ingest")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_ingest_matches_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    msgs = pd.read_parquet(f"{tables}/topic_messages.parquet")
    want = ingest_rows(msgs, "stock_quotes", "stock_name", ["current_price", "previous_close"])
    got = topic_jobs.stock_topic_ingest(spark, tables)
    cols = ["partition", "offset", "pos", "stock", "price", "previous_close", "date"]
    expected = rows_of([{"partition": w["partition"], "offset": w["offset"], "pos": w["pos"],
                         "stock": w["name"], "price": w["current_price"],
                         "previous_close": w["previous_close"], "date": w["timestamp"]}
                        for w in want], cols)
    assert_same_rows(spark_rows(got.select(*cols)), expected, "stock ingest")


COIN = Feed(name="coin", topic="coin_quotes", table="coin_records", base_url="",
            name_field="coin", fields=(PageField("current_price", "p", "currency", "float"),))

# Payloads and the rows they give, as (name, price); made up for the test.
PAYLOADS = [
    ('[{"coin_name":"a","current_price":1.5},{"coin_name":"b","current_price":2}]',
     [("a", 1.5), ("b", 2.0)]),
    ('[{"coin_name":"a","current_price":1},{"coin_name":"a","current_price":1}]',
     [("a", 1.0), ("a", 1.0)]),
    ("[]", []),
    ("oops", []),
    ('[{"coin_name":"a","current_price":1.5},{"coin_name":', []),
    ('{"coin_name":"a","current_price":1.5}', []),
    ('[{"coin_name":"a","current_price":1.5},7,{"coin_name":"b","current_price":2}]',
     [("a", 1.5), (None, None), ("b", 2.0)]),
    ('[{"coin_name":"a","current_price":1.5},null]', [("a", 1.5), (None, None)]),
    ('[{"coin_name":"a"}]', [("a", None)]),
    ('[{"coin_name":"a","current_price":"1.5"}]', [("a", None)]),
    ('[{"coin_name":5,"current_price":1}]', [("5", 1.0)]),
    ('[{"Coin_name":"a","current_price":1}]', [(None, 1.0)]),
    ('[{"stock_name":"a","current_price":1.5,"previous_close":2}]', [(None, 1.5)]),
    ('["{\\"coin_name\\":\\"a\\",\\"current_price\\":1.5}"]', [("a", 1.5)]),
    ('[{"coin_name":"a","current_price":1.5}] trailing', []),
    ('[{"coin_name":" \\u00e9 ","current_price":NaN}]', [(" é ", "NaN")]),
    (None, []),
]


def test_payload_edge_cases(spark):
    ts = dt.datetime(2026, 2, 2, 12, 0)
    rows = [(None, None if p is None else p.encode(), "coin_quotes", 0, i, ts, 0)
            for i, (p, _) in enumerate(PAYLOADS)]
    got = ingest(spark.createDataFrame(rows, ENVELOPE), COIN).collect()
    by_offset = {}
    for r in got:
        price = "NaN" if r["price"] is not None and r["price"] != r["price"] else r["price"]
        by_offset.setdefault(r["offset"], []).append((r["pos"], r["coin"], price))
    for i, (_, want) in enumerate(PAYLOADS):
        have = [(n, p) for _, n, p in sorted(by_offset.get(i, []))]
        assert have == want, f"payload {PAYLOADS[i][0]!r}"
