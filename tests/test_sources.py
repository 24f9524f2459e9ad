"""Page sources (stored and live with a fake fetcher) and the JDBC sink on embedded Derby."""

from __future__ import annotations

import decimal
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tickmill.feeds import feeds_from
from tickmill.sources.pages import fetch_pages, load_pages
from tickmill.sources.price_tables import append_jdbc, ensure_jdbc_table


# The fake fetcher below runs on Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_fetch(url):
    # Made-up pages for the test: one good page, one missing page, one time-out.
    if url.endswith("/good"):
        return 200, '<div class="price-now">$1,234.50</div>', None
    if url.endswith("/missing"):
        return 404, None, "not found"
    return None, None, "timed out"


def test_live_fetch_with_injected_fetcher(spark):
    urls = ["https://q.test/good", "https://q.test/missing", "https://q.test/slow"]
    req = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "pos int, url string")
    got = {r["url"]: r for r in fetch_pages(req, fake_fetch, partitions=2).collect()}
    assert got[urls[0]]["http_status"] == 200 and "$1,234.50" in got[urls[0]]["html"]
    assert got[urls[1]]["http_status"] == 404 and got[urls[1]]["html"] is None
    assert got[urls[2]]["http_status"] is None and got[urls[2]]["error"] == "timed out"
    assert all(r["fetched_at"] is not None for r in got.values())


def test_stored_pages_join(spark, sf001):
    crawl = spark.read.parquet(f"{sf001}/quote_pages.parquet").select("url", "http_status")
    known = crawl.select("url").first()["url"]
    req = spark.createDataFrame([(known,), ("https://nowhere.test/x",)], "url string")
    rows = load_pages(req, crawl).collect()
    assert {r["url"] for r in rows} == {known, "https://nowhere.test/x"}
    assert any(r["url"] == "https://nowhere.test/x" and r["http_status"] is None for r in rows)


def test_jdbc_append_keeps_rows_and_ignores_existing_table(spark, sf001):
    feed = feeds_from(spark, sf001)["coin"]
    url = f"jdbc:derby:memory:prices_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = (spark.read.parquet(f"{sf001}/coin_records.parquet")
            .where(F.col("coin").isNotNull()).limit(20)
            .select("id", "coin", "price", "date"))
    ensure_jdbc_table(spark, feed, url, "COIN_RECORDS", props)
    append_jdbc(rows, url, "COIN_RECORDS", props)
    ensure_jdbc_table(spark, feed, url, "COIN_RECORDS", props)
    append_jdbc(rows, url, "COIN_RECORDS", props)
    back = (spark.read.format("jdbc")
            .options(url=url, dbtable="COIN_RECORDS", pushDownPredicate="false", **props)
            .load())
    assert back.count() == 40
    prices = sorted(r["PRICE"] for r in back.select("PRICE").collect())
    expected = sorted(r["price"] for r in rows.collect()) * 2
    assert sorted(prices) == sorted(expected)
    assert all(isinstance(p, decimal.Decimal) for p in prices)
