"""Plain-Python statements of the ingest rules, used as brute-force expectations in tests."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd


def f32(x) -> float:
    return float(np.float32(x))


def _record(element):
    if isinstance(element, dict):
        return element
    if isinstance(element, str):
        try:
            inner = json.loads(element)
        except ValueError:
            return None
        return inner if isinstance(inner, dict) else None
    return None


def _name(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def ingest_rows(messages: pd.DataFrame, topic: str, name_key: str, number_keys: list[str]):
    """Rows (partition, offset, pos, name, *numbers, timestamp) of one topic's messages."""
    seen, out = set(), []
    for r in messages.itertuples(index=False):
        if r.topic != topic or (r.partition, r.offset) in seen:
            continue
        seen.add((r.partition, r.offset))
        if r.value is None:
            continue
        try:
            arr = json.loads(bytes(r.value).decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for pos, element in enumerate(arr):
            rec = _record(element)
            nums = [None] * len(number_keys)
            name = None
            if rec is not None:
                name = _name(rec.get(name_key))
                for i, key in enumerate(number_keys):
                    v = rec.get(key)
                    if isinstance(v, (int, float)) and not isinstance(v, bool):
                        nums[i] = f32(v)
            out.append({"partition": r.partition, "offset": r.offset, "pos": pos,
                        "name": name, **{k: n for k, n in zip(number_keys, nums)},
                        "timestamp": pd.Timestamp(r.timestamp).to_pydatetime()})
    return out
