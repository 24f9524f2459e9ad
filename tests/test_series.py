"""Series walks against plain-Python versions: moving average and 24-hour volatility."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pandas as pd
import pytest
from helpers import assert_same_rows, rows_of, spark_rows

from tickmill.plans import price_analytics


def _series(path):
    rows = pd.read_parquet(path)
    rows = rows[rows["coin"].notna() & rows["price"].notna()]
    rows = rows.sort_values("id").groupby(["coin", "date"], as_index=False).tail(1)
    return rows.sort_values(["coin", "date"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ewma_matches_recurrence(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = []
    for coin, g in _series(f"{tables}/coin_records.parquet").groupby("coin"):
        avg = None
        for r in g.itertuples():
            p = float(r.price)
            avg = p if avg is None else 0.2 * p + 0.8 * avg
            want.append({"coin": coin, "date": r.date, "price": p, "ewma": avg})
    got = price_analytics.ewma_price(spark, tables)
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "ewma")


def _brute_vol(points):
    out = []
    for i, (t, ret) in enumerate(points):
        window = [r for (u, r) in points if t - dt.timedelta(hours=24) < u <= t and r is not None]
        out.append((t, len(window), statistics.stdev(window) if len(window) >= 2 else None))
    return out


def test_volatility_window_edges(spark, tmp_path):
    # Made-up prices: hour edges, a point exactly 24 hours after another, a long gap, a zero price.
    base = dt.datetime(2026, 2, 2, 0, 0)
    offsets = [0, 59, 60, 61, 600, 1439, 1440, 1441, 1500, 3000, 3001, 3050, 6000, 6001]
    prices = [100, 101, 99, 102, 103, 0, 104, 105, 103, 110, 111, 109, 120, 119]
    stamps = [base + dt.timedelta(minutes=m) for m in offsets]
    pdf = pd.DataFrame({"id": range(1, len(offsets) + 1), "coin": "c", "date": stamps,
                        "price": prices})
    folder = tmp_path / "tables"
    os.makedirs(folder)
    spark.createDataFrame(pdf, "id long, coin string, date timestamp_ntz, price double") \
        .selectExpr("id", "coin", "cast(price as decimal(31,16)) as price", "date") \
        .write.parquet(str(folder / "coin_records.parquet"))
    rets = []
    for (t0, p0), (t1, p1) in zip(zip(stamps, prices), list(zip(stamps, prices))[1:]):
        rets.append((t1, math.log(p1 / p0) if p0 > 0 and p1 > 0 else None))
    want = [{"coin": "c", "date": t, "n": n, "vol": v} for t, n, v in _brute_vol(rets)]
    got = price_analytics.rolling_volatility(spark, str(folder))
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "volatility")
