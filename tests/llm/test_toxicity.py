"""The toxicity classifier: n-gram counts against plain Python, and accuracy on unseen texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tickmill.llm import queries, toxicity

WORDS = ["river", "stone", "walks", "under", "green", "quiet", "market", "paper", "season", "window"]
INSULTS = ["blorghead", "blorgface", "snarfling"]


def made_up_texts(n: int, seed: int = 3) -> list[tuple]:
    """Invented texts; one in four holds an invented insult."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = [pick.choice(WORDS) + pick.choice(WORDS) for _ in range(pick.randint(5, 60))]
        toxic = int(pick.random() < 0.25)
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS).title())
        rows.append((i, " ".join(words) + ".", toxic, "other"))
    return rows


def plain_grams(text: str | None) -> set[str]:
    text = " " + re.sub(r"[\W_]+", " ", (text or "").lower()) + " "
    return {text[i:i + n] for n in toxicity.LENGTHS for i in range(len(text) - n + 1)}


def test_ngrams_are_those_of_the_whole_text():
    long_text = "".join(random.Random(1).choices("abcdefgh é\U0001f600-", k=600_000))
    for text in (None, "", "a", "Ab c", "été\nétait!", long_text):
        assert len(toxicity.distinct_grams(text)) == len(plain_grams(text))


def test_counts_equal_a_plain_count(spark):
    rows = made_up_texts(60) + [(100, None, 1, ""), (101, "", 0, "")]
    found = toxicity.gram_counts(spark.createDataFrame(rows, "doc_id long, text string, label int, x string")
                                 .repartition(5)).collect()
    both = Counter()
    for _, text, label, _ in rows:
        both.update((g, label) for g in plain_grams(text))
    grams = {g for g, _ in both}
    assert sorted((r.toxic, r.clean) for r in found) == sorted((both[g, 1], both[g, 0]) for g in grams)


def test_unseen_texts_are_told_apart(spark):
    schema = "doc_id long, text string, label int, score string"
    seen = spark.createDataFrame(made_up_texts(600), schema)
    model = toxicity.train(seen, seen.select("doc_id", "label"))
    new = spark.createDataFrame(made_up_texts(400, seed=4) + [(900, None, 0, ""), (901, "", 0, "")], schema)
    rows = new.select("label", "text", toxicity.toxicity_score(model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.label for r in rows]) > 0.98
    assert all(r.p < 0.5 for r in rows if not r.text)
    late = "calm words " * 200_000 + "Blorghead"
    assert model.score(late) > 0.5 > model.score(late[:-9])


def test_without_both_labels_every_text_gets_the_same_score(spark):
    docs = spark.createDataFrame(made_up_texts(10), "doc_id long, text string, label int, x string")
    labels = spark.createDataFrame([(1, 0), (1, None), (None, 1), (2, 7), (3, 0)], "doc_id long, label int")
    assert toxicity.train(docs, labels).score("blorghead") == pytest.approx(1 / 4)
    assert toxicity.train(docs, labels.limit(0)).score("any") == pytest.approx(1 / 2)


def test_held_out_documents(spark, data_root):
    """Most held-out documents get their label although some labels are wrong on purpose."""
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.document_toxicity(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    unseen = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([a == b for a, b in unseen]) > 0.97
    assert np.mean([b for a, b in unseen if a == 1]) > 0.85
