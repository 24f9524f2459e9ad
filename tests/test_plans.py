"""Physical plans: pushdown, pruning, shuffles and Python stay where they belong."""

from __future__ import annotations

import contextlib
import io
import re

from tickmill.plans import price_analytics, topic_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


def test_ingest_is_one_shuffle_no_python_pushed_and_pruned(spark, sf001):
    plan = _plan(topic_jobs.coin_topic_ingest(spark, sf001))
    assert _nodes(plan, "Exchange") == 1
    assert _nodes(plan, "ArrowEvalPython") == 0 and _nodes(plan, "BatchEvalPython") == 0
    assert "EqualTo(topic,coin_quotes)" in plan
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "key" not in schema and "timestampType" not in schema


def test_scrape_parses_once_and_never_shuffles_page_bodies(spark, sf001):
    from tickmill.feeds import feeds_from
    from tickmill.operators.crawl import scrape_records
    feeds = feeds_from(spark, sf001)
    df = scrape_records(spark.read.parquet(f"{sf001}/watchlists.parquet"),
                        spark.read.parquet(f"{sf001}/quote_pages.parquet"), feeds["coin"], feeds)
    plan = _plan(df)
    assert _nodes(plan, "ArrowEvalPython") == 1
    assert _nodes(plan, "SortAggregate") == 0 or "html" not in plan.split("SortAggregate")[1][:400]


def test_serial_ids_order_only_the_block_table(spark, sf001):
    plan = _plan(topic_jobs.serial_ids(spark, sf001))
    inputs = re.findall(r"Input \[\d+\]: \[(.*?)\]\nArguments: SinglePartition", plan)
    # Only the counts per topic partition and the one-value partial max(id) are gathered.
    assert sum("_n#" in i for i in inputs) == 1
    assert all("_n#" in i or re.fullmatch(r"max#\d+L?", i) for i in inputs)


def test_series_walk_has_no_window_over_a_whole_coin(spark, sf001):
    plan = _plan(price_analytics.price_returns(spark, sf001))
    specs = re.findall(r"Arguments: \[.*?\], \[(.*?)\], \[(.*?)\]", plan)
    assert specs
    for partition, order in specs:
        # A window over rows is partitioned by (coin, block); one partitioned by coin alone
        # walks the small per-block table, ordered by block.
        assert "_blk" in partition or "_blk" in order
