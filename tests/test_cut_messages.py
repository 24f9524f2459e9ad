"""Cut payloads: what stays certain is checked by trying continuations."""

from __future__ import annotations

import datetime as dt
import json
import math
import shutil

import pytest
from tickmill.functions.cut_json import repaired_array
from tickmill.plans import message_repair
from tickmill.sources.topics import ENVELOPE

NOON = dt.datetime(2026, 2, 3, 12)
WHOLE = (' [ {"coin_name": "a\\"]}\\u00e9", "current_price": -1.5e+3, "x": [1, {"y": [] }, null]} , NaN,'
         '"{\\"coin_name\\":1}", true , [[],{}], -Infinity, 12.50, {} , 0 ] ')


def same(a, b) -> bool:
    return json.dumps(a) == json.dumps(b)


def test_every_cut_of_a_message_keeps_its_complete_elements():
    whole = json.loads(WHOLE)
    ends = []  # the text length from which each element is certain
    for n in range(len(whole)):
        at = next(i for i in range(len(WHOLE)) if (
            (r := repaired_array(WHOLE[:i])) is not None and len(json.loads(r)) > n))
        ends.append(at)
    for cut in range(WHOLE.rindex("]") + 1):
        kept = json.loads(repaired_array(WHOLE[:cut]))
        assert same(kept, whole[:len(kept)])
        assert len(kept) == sum(end <= cut for end in ends)
        # Nothing certain is left out: the next element is open, or a number that may have more digits.
        rest = WHOLE[:cut].rstrip()
        if len(kept) < len(whole) and rest and rest[-1] in ']}"e':
            for tail in ("]", ", 1]"):
                try:
                    assert len(json.loads(rest + tail)) - (tail != "]") == len(kept)
                except ValueError:
                    pass


@pytest.mark.parametrize("text", [
    None, "[]", "[1] ", "[1] x", "oops", "{", '{"a": 1', "[1,,", "[,", '[{"a" 1', "[01", "[1 2", "[tru3", "[--",
    '[{1:', '["\n', '["\\x', "[}", '[{"a":1]', '[{"a":1,}', "7", "[1.e", "[+1", '[{"a":[1}'])
def test_text_that_nothing_repairs(text):
    assert repaired_array(text) is None


@pytest.mark.parametrize("text,kept", [
    ("", []), ("  ", []), ("[", []), ("[1", []), ("[1 ", [1]), ("[1,", [1]), ("[-", []), ("[1.", []), ("[1e", []),
    ("[tr", [True]), ("[n", [None]), ("[-I", [-math.inf]), ('["a', []), ('["a"', ["a"]), ('[{"a": nul', []),
    ('[["x\\u00', []), ("[0", []), ('[{"a":1}', [{"a": 1}])])
def test_what_is_certain_at_the_end(text, kept):
    assert same(json.loads(repaired_array(text)), kept)


def test_recovered_rows_are_loaded_once(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/feed_config.parquet", tmp_path)
    for table in ("coin_records", "stock_records"):
        shutil.copy(f"{sf0001}/{table}.parquet", tmp_path)
    values = [('coin_quotes', '[{"coin_name": "a", "current_price": 1.5}, {"coin_name": "b", "current_price": NaN}, 7, {"co'),
              ('coin_quotes', '[{"coin_name": "whole", "current_price": 1}]'), ('coin_quotes', 'oops'),
              ('stock_quotes', '[{"stock_name": "S (S)", "current_price": 2, "previous_close": 3}, '),
              ('coin_quotes', None)]
    rows = [(None, v and v.encode(), topic, 0, i, NOON, 0) for i, (topic, v) in enumerate(values)]
    spark.createDataFrame(rows + rows[:1], ENVELOPE).write.parquet(str(tmp_path / "topic_messages.parquet"))
    root = str(tmp_path / "tables")
    for _ in range(2):
        found = message_repair.cut_message_recovery(spark, str(tmp_path), root).collect()
        assert sorted((r.feed, r.offset, r.pos, r.name, str(r.price), r.previous_close) for r in found) == [
            ("coin", 0, 0, "a", "1.5", None), ("coin", 0, 1, "b", "nan", None), ("coin", 0, 2, None, "None", None),
            ("stock", 3, 0, "S (S)", "2.0", 3.0)]
        for feed, table in message_repair.price_tables(spark, str(tmp_path), root).items():
            stored = spark.read.parquet(f"{sf0001}/{table.feed.table}.parquet")
            assert table.read().count() == stored.count() + 1
            assert table.read().orderBy("id", ascending=False).first()[1] == {"coin": "a", "stock": "S (S)"}[feed]
