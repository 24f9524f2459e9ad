"""Texts and tables that once stopped a corpus job or spoilt its result; all of them are made up."""

from __future__ import annotations

import base64
import random
import string
import time
import zlib

import corpus_pipeline
import numpy as np
from tickmill.llm import contamination, packing, personal_data, secret_scan

DOCS = "doc_id long, text string"


def test_very_long_numbers_are_no_addresses(spark):
    text = "0" * 5000 + "1.1.1.1 and " + "9" * 6000 + ".1.1.1"
    assert (0, 5007, "ip") in personal_data.known_formats(text)
    docs = spark.createDataFrame([(1, text, "en")], DOCS + ", lang string")
    assert "1.1.1.1" not in corpus_pipeline.mask_personal_data(spark, docs, "").first().text


def test_one_repeated_word_in_document_and_benchmark(spark, tmp_path):
    items = spark.createDataFrame([(1, "so " * 400)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so " * 8000 + "end"), (2, "so so"), (3, None)], DOCS)
    start = time.monotonic()
    found = {r.doc_id: len(r.hit_words) for r in contamination.contaminated_words(docs, items).collect()}
    assert found == {1: 8000, 2: 0, 3: 0}
    assert time.monotonic() - start < 40


def test_columns_of_any_name_pass_the_benchmark_stage(spark, tmp_path):
    names = ["words", "places", "found", "n_words", "hit_words", "doc", "row", "found_id"]
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "clean text", *range(8)), (2, f"a {passage} b", *range(8))],
                                 DOCS + "".join(f", {n} int" for n in names))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, "clean text", *range(8))]
    found = contamination.contaminated_words(docs, spark.read.parquet(str(tmp_path / "benchmark.parquet")))
    assert [r.n_words for r in found.orderBy("doc_id").collect()] == [2, 14]


def test_random_keys_are_found_beside_base64(spark):
    pick = random.Random(7)
    words = ["configuration", "temperature", "international", "user-settings", "path/to/something"]
    texts = [" ".join(pick.choices(words, k=8)) for _ in range(2000)]
    blob = base64.b64encode(pick.randbytes(750_000)).decode()
    lines = "\n".join(blob[i:i + 76] for i in range(0, len(blob), 76))
    docs = spark.createDataFrame(list(enumerate([*texts, blob, lines])), DOCS)
    ratios = secret_scan.likelihood_ratios(secret_scan.transition_counts(secret_scan.labelled_strings(docs)))
    keys = ["".join(pick.choices(string.ascii_letters + string.digits, k=20)) for _ in range(200)]
    assert np.mean([bool(secret_scan.find_secrets(f"see {k} here", ratios, 15.0)) for k in keys]) >= 0.95
    assert not any(secret_scan.find_secrets(text, ratios, 15.0) for text in texts)


def test_small_sources_send_whole_stretches():
    lengths = {0: 100_000_000, 5: 1000, 9: 30_000, **{q: 1500 for q in range(100, 300)}}
    schedule = packing.Schedule.plan(lengths, {}, 2048 * 32, 2048)
    assert len(list(schedule.pieces(5, 0, 1000))) <= 2
    assert len(list(schedule.pieces(9, 0, 30_000))) <= 16
    places = [next(schedule.pieces(q, 0, 1500))[2] for q in range(100, 300)]
    assert np.histogram(places, 4, (0, sum(lengths.values())))[0].min() > 20


def test_stretches_fill_the_stream_without_gaps():
    lengths = {3: 5000, 7: 1, 8: 40_000, 11: 777, 12: 2048}
    for shares in ({}, {7: 0.5, 8: 0.1}):
        schedule = packing.Schedule.plan(lengths, shares, 4096, 256)
        taken = np.zeros(sum(lengths.values()), int)
        for queue, length in lengths.items():
            for start in range(0, length, 1000):
                part, sent = min(1000, length - start), 0
                for first, n, place in schedule.pieces(queue, start, part):
                    assert first == sent
                    sent += n
                    taken[place:place + n] += 1
                assert sent == part
        assert (taken == 1).all()
