"""Reports that join watchlists, topic and archive, against plain-Python versions of them."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tickmill.plans import  schedule_jobs, topic_jobs, watchlist_jobs

FIVE = dt.timedelta(minutes=5)


def floor5(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)


def ticker(name: str | None) -> str | None:
    if name is None or not name.endswith(")") or "(" not in name:
        return None
    return name[name.rindex("(") + 1:-1] or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_poll_delivery_report(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    polls = schedule_jobs.poll_grid(spark, tables).collect()
    symbols = {r.list_id: r.symbols
               for r in spark.read.parquet(f"{tables}/watchlists.parquet").collect()}
    sent = Counter()
    for feed, rows, name in (("coin", topic_jobs.coin_topic_ingest(spark, tables), "coin"),
                             ("stock", topic_jobs.stock_topic_ingest(spark, tables), "stock")):
        messages = defaultdict(dict)
        for r in rows.collect():
            if r["date"] is not None:
                text = r[name] if feed == "coin" else ticker(r[name])
                messages[r["partition"], r["offset"], r["date"]][r["pos"]] = text
        for (_, _, at), names in messages.items():
            sent[feed, floor5(at), tuple(names[i] for i in sorted(names))] += 1
    days = defaultdict(list)
    for p in sorted(polls, key=lambda p: p.poll_ts):
        own = tuple(symbols[p.list_id] or ())
        if own:
            days[p.list_id, p.poll_ts.date()].append(
                0 if None in own else sent[p.feed, p.poll_ts, own])
    expected = {}
    for key, counts in days.items():
        run = longest = 0
        for n in counts:
            run = 0 if n else run + 1
            longest = max(longest, run)
        expected[key] = (len(counts), sum(n > 0 for n in counts), sum(n > 1 for n in counts), longest)
    got = {(r[0], r[1]): tuple(r[2:])
           for r in watchlist_jobs.poll_delivery_report(spark, tables).collect()}
    assert got == expected
    assert any(v[1] for v in got.values())
