"""Number cleaners, price storage, HTML class text and calendars on hand-made cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tickmill.functions.calendar import in_session
from tickmill.functions.numbers import (currency_to_number, float_price_to_decimal,
                                        plain_number, strip_text)

# Made-up price texts for the test: text, currency cleaner result, plain cleaner result.
NUMBER_TEXTS = [
    ("$22,470.52", 22470.52, None),
    ("154.82", 154.82, 154.82),
    ("\n 94.8\t", None, 94.8),
    ("1,234.50", 1234.5, None),
    ("$$1,2$", 12.0, None),
    ("$-5", -5.0, None),
    ("-$5", None, None),
    (" $1", None, None),
    ("1e3", 1000.0, 1000.0),
    ("N/A", None, None),
    ("", None, None),
    (" 7.25 ", None, 7.25),
    ("+.5", 0.5, 0.5),
    ("1.", 1.0, 1.0),
    ("1.5d", None, None),
    ("Infinity", None, None),
    (None, None, None),
]


def test_number_cleaners(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_TEXTS], "t string")
    got = df.select(currency_to_number("t").alias("c"), plain_number("t").alias("p")).collect()
    for (text, cur, plain), row in zip(NUMBER_TEXTS, got):
        assert (row["c"], row["p"]) == (cur, plain), repr(text)


def test_strip_keeps_inner_space(spark):
    row = spark.createDataFrame([("\t Apple Inc. (AAPL) \n",)], "t string") \
        .select(strip_text("t").alias("s")).first()
    assert row["s"] == "Apple Inc. (AAPL)"


@pytest.mark.parametrize("value,text", [
    (22470.52, "22470.52"), (0.07441, "0.07441"), (131072.01, "131072.02"),
    (2474855.75, "2474855.8"), (1e-5, "0.0000100000000000"), (20.21, "20.21"),
])
def test_float_prices_store_shortest_text(spark, value, text):
    row = spark.createDataFrame([(value,)], "v double") \
        .select(float_price_to_decimal(F.col("v").cast("float")).alias("d")).first()
    assert row["d"] == decimal.Decimal(text)


def test_nan_and_overflow_prices_are_null(spark):
    rows = spark.createDataFrame([(float("nan"),), (3.0e38,), (None,)], "v double") \
        .select(float_price_to_decimal(F.col("v").cast("float")).alias("d")).collect()
    assert [r["d"] for r in rows] == [None, None, None]


# Made-up page fragments for the test: selector, page, expected text.
HTML_CASES = [
    ("p", '<div class="x p"><b>$1</b>,200</div>', "$1,200"),
    ("p", '<i class="p">1</i><i class="p">2</i>', "1"),
    ("p", '<div class="p">1<div>2</div>3</div>4', "123"),
    ("p", '<div class="p">A&amp;B<!-- c --><br>C</div>', "A&BC"),
    ("p", '<div><b class="p">1</div>2', "1"),
    ("p", "<script>\"<i class='p'>0</i>\"</script><i class=\"p\">1</i>", "1"),
    ("p", '<i class="price">1</i>', None),
    ("A(1) B(2)", '<h1 class="A(1) B(2)">x</h1>', "x"),
    ("A(1) B(2)", '<h1 class="B(2) A(1)">x</h1>', None),
    ("A(1) B(2)", '<h1 class="A(1) B(2) C">x</h1>', None),
    ("p", '<span class="p">&#36;1&nbsp;000</span>', "$1 000"),
    ("p", '<p class="p">open <b>bold', "open bold"),
    ("p", '<div class="p"><style>.a{}</style>9<script>x</script></div>', ".a{}9x"),
    ("p", '<img class="p"><i class="p">2</i>', ""),
    ("p", '<div class="P">1</div>', None),
    ("p", '<p class="p">one<p>two', "one"),
    ("p", '<p class="p">one<b>bold<div>two</div>', "onebold"),
    ("p", '<p class="p">one<button><p>in</p></button>two<h2>three</h2>', "oneintwo"),
    ("p", '<ul><li class="p">one<ul><li>in<li>ner</ul>more<li>two</ul>', "oneinnermore"),
    ("p", '<dl><dt class="p">term<dd>text</dl>', "term"),
    ("p", '<table><tr><td class="p">1<td>2<tr><td>3</table>4', "1"),
    ("p", '<table><tr class="p"><td>1<td>2<tr><td>3</table>4', "12"),
    ("p", '<div class="p"><table><td>1</div>2</table>3</div>4', "123"),
    ("p", '<select><option class="p">1<option>2</select>', "1"),
    ("p", '<div class="p"/>x</div>y', "x"),
    ("p", '<svg><g class="p"/>x</svg>', ""),
    ("p", '<span class="p">a<div>b</span>c</div>d</span>e', "abcd"),
    ("p", '<div class="p">1<b><p>2</b>3</p>4</div>5', "1234"),
    ("p", '<a class="p">one<a>two</a>', "one"),
]


# UTC time, whether it is inside the stock session.
SESSION_CASES = [
    (dt.datetime(2024, 1, 1, 13, 55), False),
    (dt.datetime(2024, 1, 1, 14, 0), True),
    (dt.datetime(2024, 1, 5, 21, 55), True),
    (dt.datetime(2024, 1, 5, 22, 0), False),
    (dt.datetime(2024, 1, 6, 15, 0), False),
    (dt.datetime(2024, 1, 7, 15, 0), False),
]


def test_stock_session(spark):
    df = spark.createDataFrame([(t,) for t, _ in SESSION_CASES], "t timestamp_ntz")
    got = [r["s"] for r in df.select(in_session("t").alias("s")).collect()]
    assert got == [s for _, s in SESSION_CASES]


def test_tick_counts_over_a_month(spark):
    from tickmill.feeds import Feed
    from tickmill.plans.schedule_jobs import poll_ticks
    lists = spark.createDataFrame(
        [(1, dt.datetime(2023, 12, 1), None)],
        "list_id long, created_at timestamp, retired_at timestamp")
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31)
    coin = Feed(name="coin", topic="c", table="t", base_url="")
    stock = Feed(name="stock", topic="s", table="t", base_url="", weekdays=(1, 2, 3, 4, 5),
                 first_hour=14, last_hour=21)
    assert poll_ticks(lists, coin, start, end).count() == 8640
    assert poll_ticks(lists, stock, start, end).count() == 2112
