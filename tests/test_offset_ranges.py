"""Ranges of offsets against plain sets of numbers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tickmill.operators import offset_ranges
from tickmill.session import keyed_state
from tickmill.sources.topics import ENVELOPE, stream_topic_export
from tickmill.streaming.seen_offsets import add_offsets, distinct_stream, unseen

NOON = dt.datetime(2026, 2, 3, 12)


@given(st.lists(st.lists(st.integers(0, 40), min_size=1, max_size=12), max_size=8))
def test_batches_of_offsets_pass_once_and_leave_the_fewest_ranges(batches):
    ranges, seen = np.zeros((0, 2), np.int64), set()
    for batch in batches:
        offsets = np.array(batch, np.int64)
        new = unseen(ranges, offsets)
        assert offsets[new].tolist() == [x for i, x in enumerate(batch) if x not in seen and x not in batch[:i]]
        seen |= set(batch)
        ranges = add_offsets(ranges, offsets[new]) if new.any() else ranges
    assert {x for a, b in ranges.tolist() for x in range(a, b + 1)} == seen
    assert all(b + 1 < c for (_, b), (c, _) in zip(ranges.tolist(), ranges.tolist()[1:]))


def test_merged_ranges_cover_the_same_numbers(spark):
    pick, block = random.Random(3), offset_ranges.BLOCK
    numbers = [(k, pick.choice([0, block - 20, 5 * block]) + pick.randrange(40)) for k in "ab" for _ in range(90)]
    rows = spark.createDataFrame([(k, n, n) for k, n in numbers], "k string, first long, last long")
    merged = offset_ranges.merged_ranges(offset_ranges.merged_ranges(rows, ["k"]).union(rows), ["k"])
    found = [tuple(r) for r in merged.collect()]
    assert sorted((k, n) for k, a, b in found for n in range(a, b + 1)) == sorted(set(numbers))
    starts = [(k, n) for k, n in set(numbers) if (k, n - 1) not in numbers or n % block == 0]
    assert len(found) == len(starts)
    probe = spark.createDataFrame([(k, n) for k in "ab" for n in range(block - 30, block + 30)], "key string, n long")
    outside = offset_ranges.outside_ranges(probe, merged, {"key": "k"}, "n").collect()
    assert {tuple(r) for r in outside} == {tuple(r) for r in probe.collect()} - set(numbers)


def test_a_stream_passes_late_and_repeated_copies_once(spark, scratch):
    offsets = [5, 1, 2, 2, 9, 1, 3, 4, 5, 0, 9, 7]
    for i in range(0, 12, 4):
        rows = [(None, b"v", "t", n % 2, n, NOON, 0) for n in offsets[i:i + 4]]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    passed = []
    stream = distinct_stream(stream_topic_export(spark, f"{scratch}/topic", max_files_per_trigger=1))
    with keyed_state(spark):
        query = (stream.writeStream.foreachBatch(lambda batch, _: passed.extend(batch.collect()))
                 .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.offset for r in passed) == sorted(set(offsets))
    assert {(bytes(r.value), r.timestamp, r.key) for r in passed} == {(b"v", NOON, None)}
