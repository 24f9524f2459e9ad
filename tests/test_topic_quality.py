"""Message-quality and approximate queries against plain-Python statements of their rules."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from brute import _record, f32, ingest_rows
from helpers import assert_same_rows, rows_of, spark_rows

from tickmill.plans import price_analytics, schedule_jobs, topic_jobs

KEYS = {"coin_quotes": ("coin_name", ["current_price"], "stock_name"),
        "stock_quotes": ("stock_name", ["current_price", "previous_close"], "coin_name")}


def _distinct(folder):
    msgs = pd.read_parquet(f"{folder}/topic_messages.parquet")
    return msgs.drop_duplicates(["topic", "partition", "offset"])


def _array(value):
    if value is None:
        return None
    try:
        arr = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return None
    return arr if isinstance(arr, list) else None


def _bad(element, name_key, numbers):
    rec = _record(element)
    if rec is None:
        return True
    name = rec.get(name_key)
    if name is None:
        return True
    for key in numbers:
        v = rec.get(key)
        if not isinstance(v, (int, float)) or isinstance(v, bool) or math.isnan(f32(v)):
            return True
    return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_reasons(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = []
    for r in _distinct(tables).itertuples():
        if r.topic not in KEYS:
            continue
        name_key, numbers, other = KEYS[r.topic]
        arr = _array(r.value)
        if r.value is None:
            reason = "null_value"
        elif arr is None:
            reason = "not_array"
        elif not arr:
            reason = "empty"
        elif any(isinstance(_record(e), dict) and other in _record(e) for e in arr):
            reason = "wrong_feed"
        elif any(_bad(e, name_key, numbers) for e in arr):
            reason = "bad_element"
        else:
            continue
        want.append({"topic": r.topic, "partition": r.partition, "offset": r.offset,
                     "timestamp": r.timestamp, "reason": reason,
                     "elements": None if arr is None else len(arr),
                     "payload": None if r.value is None else bytes(r.value).decode("utf-8", "replace")})
    got = topic_jobs.message_quarantine(spark, tables)
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "quarantine")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_misrouted_messages(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    foreign = {"coin_quotes": ("stock", {"stock_name", "previous_close"}),
               "stock_quotes": ("coin", {"coin_name"})}
    want = []
    for r in _distinct(tables).itertuples():
        if r.topic not in foreign:
            continue
        arr = _array(r.value) or []
        feed, keys = foreign[r.topic]
        n = sum(1 for e in arr if isinstance(_record(e), dict) and keys & set(_record(e)))
        if n:
            want.append({"topic": r.topic, "partition": r.partition, "offset": r.offset,
                         "timestamp": r.timestamp, "expected_feed": feed, "records": n})
    got = topic_jobs.misrouted_messages(spark, tables)
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "misrouted")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_volume_daily(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    acc = {}
    for r in _distinct(tables).itertuples():
        key = (r.topic, r.timestamp.date())
        arr = _array(r.value)
        m, u, n, b = acc.get(key, (0, 0, 0, 0))
        acc[key] = (m + 1, u + (arr is None), n + (len(arr) if arr is not None else 0),
                    b + (len(bytes(r.value)) if r.value is not None else 0))
    want = [{"topic": t, "day": d, "messages": m, "unreadable": u, "records": n, "bytes": b}
            for (t, d), (m, u, n, b) in acc.items()]
    got = topic_jobs.message_volume_daily(spark, tables)
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "volume")


def _nan_as_text(v):
    """NaN is not JSON; writers quote it, so compare it as the text "NaN" on both sides."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return {k: _nan_as_text(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_nan_as_text(x) for x in v]
    return v


def _kind(e):
    if e is None:
        return "null"
    if isinstance(e, bool):
        return "boolean"
    if isinstance(e, (int, float)):
        return "number"
    return {str: "string", dict: "object", list: "array"}[type(e)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_elements(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = {}
    for r in _distinct(tables).itertuples():
        for pos, e in enumerate(_array(r.value) or []):
            want[(r.topic, r.partition, r.offset, pos)] = e
    got = topic_jobs.message_elements(spark, tables).collect()
    assert len(got) == len(want)
    for row in got:
        e = want[(row["topic"], row["partition"], row["offset"], row["pos"])]
        assert row["kind"] == _kind(e)
        if isinstance(e, str):
            assert row["element"] == e
        elif e is None:
            assert row["element"] is None
        elif isinstance(e, float) and math.isnan(e):
            assert row["element"] in ("NaN", '"NaN"')
        else:
            assert _nan_as_text(json.loads(row["element"])) == _nan_as_text(e)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_symbols_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    msgs = pd.read_parquet(f"{tables}/topic_messages.parquet")
    exact = {}
    for topic, (name_key, numbers, _) in KEYS.items():
        for w in ingest_rows(msgs, topic, name_key, numbers):
            if w["name"] is not None:
                exact.setdefault((topic, w["timestamp"].date()), set()).add(w["name"])
    got = {(r["topic"], r["day"]): r["names"]
           for r in topic_jobs.approx_daily_symbols(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, names in exact.items():
        assert abs(got[key] - len(names)) <= max(1, 0.05 * len(names))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = pd.read_parquet(f"{tables}/coin_records.parquet")
    rows = rows[rows["coin"].notna() & rows["price"].notna()]
    groups = {(c, d): sorted(float(p) for p in g["price"])
              for (c, d), g in rows.groupby(["coin", rows["date"].dt.date])}
    got = price_analytics.approx_price_quantiles(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        prices = groups[(r["coin"], r["day"])]
        n = len(prices)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watchlist_audit(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lists = pd.read_parquet(f"{tables}/watchlists.parquet")
    want = []
    for r in lists.itertuples():
        symbols = list(r.symbols) if r.symbols is not None else []
        if not symbols:
            want.append({"list_id": r.list_id, "pos": None, "symbol": None, "issue": "empty"})
        for pos, s in enumerate(symbols):
            if s != s.strip():
                issue = "white_space"
            elif (r.feed == "coin" and s != s.lower()) or (r.feed != "coin" and s != s.upper()):
                issue = "case"
            elif s in symbols[:pos]:
                issue = "repeat"
            else:
                continue
            want.append({"list_id": r.list_id, "pos": pos, "symbol": s, "issue": issue})
    got = schedule_jobs.watchlist_audit(spark, tables)
    assert_same_rows(spark_rows(got), rows_of(want, got.columns), "audit")

