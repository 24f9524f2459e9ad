"""The shapes of poll records against a count in plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickmill.plans.topic_jobs import record_shape_history
from tickmill.sources.topics import ENVELOPE

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number",
         type(None): "null"}


def expected_shapes(messages) -> set[tuple]:
    records, found = {}, {}
    for m in {(m.topic, m.partition, m.offset): m for m in messages}.values():
        try:
            elements = json.loads(bytes(m.value or b"").decode("utf-8", "replace"))
        except ValueError:
            continue
        for e in elements if isinstance(elements, list) else []:
            if isinstance(e, str):
                try:
                    e = json.loads(e)
                except ValueError:
                    continue
            if isinstance(e, dict):
                day = (m.topic, m.timestamp.date())
                records[day] = records.get(day, 0) + 1
                for key, value in e.items():
                    found.setdefault((*day, key, TYPES[type(value)]), []).append(
                        (m.timestamp, m.partition, m.offset))
    first = {}
    for topic, day, key, kind in sorted(found):
        first.setdefault((topic, key, kind), day)
    return {(t, d, k, kind, len(at), records[t, d], *min(at)[1:], first[t, k, kind] == d)
            for (t, d, k, kind), at in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive(spark, data_root, folder):
    messages = spark.read.parquet(f"{data_root}/{folder}/topic_messages.parquet").collect()
    found = [tuple(r) for r in record_shape_history(spark, f"{data_root}/{folder}").collect()]
    assert set(found) == expected_shapes(messages) and len(found) == len(set(found))


def test_made_up_changes(spark, scratch):
    values = ['[{"a": 1, "b": {"a": "x"}}, "{\\"a\\": \\"1\\"}", 7, "no", {}]', '[{"a": NaN, "a": "NaN"}, {"b": -Infinity}]',
              '[{"\\u0061": null}, {"a": [1]}, {"a": true}, "{} {}"]', '[{"a": 1}', None, "{}"]
    rows = [(None, v and v.encode(), "t", i % 2, i, dt.datetime(2026, 2, 3 + i // 2), 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{scratch}/topic_messages.parquet")
    found = {tuple(r) for r in record_shape_history(spark, scratch).collect()}
    assert found == expected_shapes(spark.read.parquet(f"{scratch}/topic_messages.parquet").collect())
