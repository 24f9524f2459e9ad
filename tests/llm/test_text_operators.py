"""Scans, quality, sharding, search and packing on small tables, against plain-Python versions.

All texts, keys and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickmill.llm import packing, personal_data, quality, secret_scan, sharding, top_k

DOCS = "doc_id long, text string, source string"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split())
                    for _ in range(n))


# ---------------------------------------------------------------- sharding

@pytest.mark.parametrize("keys", [[], [None], [7] * 40, list(range(101)), [1] * 50 + [None] * 3])
def test_shards_differ_by_one_row_at_most(spark, keys):
    rows = spark.createDataFrame([(k, "x") for k in keys], "doc_id long, shard string")
    out = sharding.assign_shards(rows, "doc_id", 4).toPandas()
    assert len(out) == len(keys) and list(out.columns) == ["doc_id", "shard", "slot"]
    counts = [int((out.shard == s).sum()) for s in range(4)]
    assert max(counts) - min(counts) <= 1
    for s in range(4):
        assert sorted(out.slot[out.shard == s]) == list(range(counts[s]))


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id").coalesce(1)
    before = sharding.assign_shards(rows, "doc_id", 8).toPandas().set_index("doc_id").shard
    after = sharding.assign_shards(rows, "doc_id", 9).toPandas().set_index("doc_id").shard
    moved = (before != after.reindex(before.index)).mean()
    assert 1 / 9 <= moved < 0.35  # a plain modulo would move 8 of 9 rows


def test_overflow_walks_clockwise():
    shares = sharding.deal_arcs({0: 6, 1: 0, 2: 1}, [0, 1, 2, 0], 3)
    assert [(s.arc, s.first, s.end, s.shard) for s in shares] == [
        (0, 0, 3, 0), (2, 0, 1, 2), (0, 3, 5, 1), (0, 5, 6, 2)]


# ---------------------------------------------------------------- search

def test_top_k_equals_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 12)))]
    vectors += [(300 + i, vectors[5][1]) for i in range(40)]  # many ties
    vectors += [(5, vectors[5][1]), (900, None), (901, [1.0, None]), (902, [float("nan")] * 12),
                (903, [float("inf")] * 12), (None, [0.1] * 12)]
    frame = top_k.integer_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    got = top_k.search_top_k(frame.where("vec_id % 50 = 5 or vec_id = 5"), frame, 10, shard_rows=64)
    good = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int))
            for i, v in vectors[:341]]
    expected = []
    for at, (i, q) in enumerate(good):
        if i % 50 == 5:
            scored = sorted((-int(q @ v), j) for other, (j, v) in enumerate(good) if other != at)
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored[:10], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_top_k_can_be_counted(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    vectors = top_k.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert top_k.search_top_k(vectors.where("vec_id < 3"), vectors, 5).count() == 15


def test_top_k_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    two = top_k.integer_vectors(spark.createDataFrame([(1, [0.5]), (2, [-0.5, 0.1])], schema))
    assert [tuple(r) for r in top_k.search_top_k(two.where("vec_id = 1"), two).collect()] == [
        (1, 1, 2, -512 * 512)]
    none = top_k.integer_vectors(spark.createDataFrame([], schema))
    assert top_k.search_top_k(none, none).collect() == []


# ---------------------------------------------------------------- quality

def test_quality_tells_held_out_texts_apart(spark):
    rng = random.Random(5)

    def junk() -> str:
        return " ".join(rng.choice(["###", "$$$ buy", "!!! win", "click"]) for _ in range(60))

    rows = [(i, words(rng, 60) if i % 2 else junk(), "a") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)],
                                   "doc_id long, label int")
    model = quality.train(docs, labels, max_rows=150)
    scores = docs.where("doc_id >= 200").select("doc_id", quality.quality_score(model).alias("s"))
    right = [(r.s >= 0.5) == bool(r.doc_id % 2) for r in scores.collect()]
    assert np.mean(right) > 0.95


def test_quality_without_labels_or_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "x " * 50_000, "a")], DOCS)
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    scores = [r[0] for r in docs.select(quality.quality_score(model)).collect()]
    assert scores == [0.5] * 3


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:2000], y[:2000], rounds=20, pairs=1, pair_rounds=60)
    assert ((model.scores(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.9


# ---------------------------------------------------------------- secrets

def test_secret_formats():
    text = 'API_KEY: "abcd1234" token=short é AKIAABCDEFGHIJKL ' + "0f" * 16 + " password = x"
    kinds = [(k, text[a:b]) for a, b, k in secret_scan.known_secrets(text)]
    assert kinds == [("assign", 'API_KEY: "abcd1234'), ("access", "AKIAABCDEFGHIJKL"),
                     ("hex", "0f" * 16)]
    # A failed match is not tried again from its middle.
    assert secret_scan.known_secrets("token=secret: abcdefghijk") == []


def test_random_strings_are_found_and_long_words_are_not(spark):
    rng = random.Random(2)

    def key(n: int) -> str:
        return "".join(rng.choice(secret_scan.ALPHABET[:62]) for _ in range(n))

    names = ["customer_account_number", "configuration_manager", "international_transaction",
             "documentation_generator"]
    samples = spark.createDataFrame([(key(40), 1) for _ in range(300)]
                                    + [(n, 0) for n in names * 80] + [(None, 1), ("", 0)],
                                    "text string, label int")
    ratios = secret_scan.likelihood_ratios(secret_scan.transition_counts(samples))
    secret, plain = key(32), "transaction_documentation_manager"
    docs = spark.createDataFrame([(1, f"see {secret} and {plain}", "a"), (2, None, "a"), (3, "", "a")],
                                 DOCS)
    found = {r[0]: [tuple(s) for s in r[1]]
             for r in docs.select("doc_id", secret_scan.secret_spans(ratios)).collect()}
    assert found == {1: [(4, 36, "random")], 2: [], 3: []}


def trained_on_digests(spark) -> np.ndarray:
    """Ratios learned from texts whose only secrets are hex digests."""
    rng = random.Random(6)
    parts = ["inter", "national", "configur", "ation", "manage", "ment", "custom", "develop", "record"]
    # The digests are made up for the test.
    docs = [(i, f"{''.join(rng.choices(parts, k=3))} {''.join(rng.choices(parts, k=4))} "
                f"token={rng.getrandbits(160):040x}", "a") for i in range(2000)]
    samples = secret_scan.labelled_strings(spark.createDataFrame(docs, DOCS))
    return secret_scan.likelihood_ratios(secret_scan.transition_counts(samples))


def test_keys_of_any_alphabet_are_found_where_texts_hold_only_digests(spark):
    ratios, rng = trained_on_digests(spark), random.Random(8)
    for alphabet in (secret_scan.ALPHABET[:62], *secret_scan.KEY_ALPHABETS):
        # The keys are made up for the test.
        keys = ["".join(rng.choices(alphabet, k=24)) for _ in range(200)]
        assert sum(bool(secret_scan.find_secrets(k, ratios, 15.0)) for k in keys) >= 190, alphabet
    for plain in ("-" * 20, "=" * 70, "+------+------+------+", "a" * 30, "40802508217876254537",
                  "international_configuration_record"):
        assert secret_scan.find_secrets(plain, ratios, 15.0) == [], plain


def test_short_keys_are_found_and_short_words_and_numbers_are_not(spark):
    ratios, rng = trained_on_digests(spark), random.Random(9)
    # The keys are made up for the test.
    keys = ["".join(rng.choices(secret_scan.ALPHABET[:62], k=16)) for _ in range(200)]
    assert sum(bool(secret_scan.find_secrets(f"see {k}.", ratios, 15.0)) for k in keys) >= 180
    numbers = ["".join(rng.choices("0123456789", k=k)) for k in range(12, 20) for _ in range(50)]
    for plain in (*numbers, "internationalrecord", "custom_record", "managementation", "-" * 12):
        assert secret_scan.find_secrets(plain, ratios, 15.0) == [], plain


def test_without_samples_only_known_formats_are_found(spark):
    none = spark.createDataFrame([], "text string, label int")
    ratios = secret_scan.likelihood_ratios(secret_scan.transition_counts(none))
    assert secret_scan.find_secrets("Zk3" * 20, ratios, 15.0) == []


# ---------------------------------------------------------------- personal data

def test_personal_formats():
    text = ("jo.x@mail.example.org 10.0.300.1 192.168.0.10 4111 1111 1111 1111 4111111111111112 "
            "+1 (202) 555-0100 +12345")
    assert [(k, text[a:b]) for a, b, k in personal_data.known_formats(text)] == [
        ("email", "jo.x@mail.example.org"), ("ip", "192.168.0.10"),
        ("phone", "+1 (202) 555-0100")]
    assert [k for *_, k in personal_data.known_formats("é 4111-1111-1111-1111, ok")] == ["card"]


def test_addresses_are_found_as_by_one_pattern():
    # Random strings of the characters that addresses are made of.
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    chance = random.Random(5)
    for _ in range(20_000):
        text = "".join(chance.choices("ab1@._ ", k=chance.randint(1, 30)))
        assert ([s[:2] for s in personal_data.mail_addresses(text)]
                == [m.span() for m in pattern.finditer(text)]), text


@pytest.mark.parametrize("text", ["a" * 400_000 + " 5@", "1" * 400_000 + " a@b.c.", "a@" * 100_000,
                                  "token=abcdefghij1 " * 40_000], ids=["letters", "digits", "at", "keys"])
def test_long_runs_take_no_longer_than_texts_of_words(text):
    started = time.process_time()
    weights = personal_data.Weights(np.ones(personal_data.FEATURES), 1.0, 1.0)
    personal_data.find_personal(text, weights, 0.9)
    secret_scan.find_secrets(text, np.zeros((len(secret_scan.ALPHABET),) * 2), 15.0)
    assert time.process_time() - started < 10


def test_repeated_entities_get_one_label(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(200):
        number = "".join(rng.choice("0123456789") for _ in range(7))
        texts.append(f"{words(rng, 5)} +1 202 {number} {words(rng, 9)} +1 202 {number}, {words(rng, 3)} "
                     f"{rng.randrange(100)}")
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCS)
    weights = personal_data.train(docs)
    text = "call +1 202 5550123 today " + words(rng, 300) + " or 2025550123 but not 77 or 1234567"
    spans = [(k, text[a:b]) for a, b, k in personal_data.find_personal(text, weights, 0.9)]
    assert spans == [("phone", "+1 202 5550123"), ("linked", "2025550123")]
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, text, "a")], DOCS)
    masked = [r[0] for r in odd.select(personal_data.masked_text(weights)).collect()]
    assert masked[:2] == [None, ""]
    assert masked[2].startswith("call <phone> today") and "or <linked> but not 77" in masked[2]


@pytest.mark.parametrize("place", [0, 10, 20])
def test_a_known_number_reaches_all_its_repeats(place):
    # Plain numbers are a little more likely not to be personal.
    weights = personal_data.Weights(np.array([-0.5] + [0.0] * (personal_data.FEATURES - 1)), 0.0, 1.5)
    parts = ["2025550123"] * 20
    parts.insert(place, "+1 202 5550123")
    text = " and then ".join([*parts, "3035550199", "3035550199"])
    kinds = [(k, text[a:b]) for a, b, k in personal_data.find_personal(text, weights, 0.9)]
    assert sorted(kinds) == [("linked", "2025550123")] * 20 + [("phone", "+1 202 5550123")]


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    rng = random.Random(12)
    texts = [f"+1 202 {5550000 + i} {words(rng, 5)} " + f"202{5550000 + i} {rng.randrange(99)} " * (i % 4)
             for i in range(60)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCS)
    first = docs.orderBy(F.xxhash64("text")).first()
    copies = spark.createDataFrame([tuple(first)] * 100, DOCS)
    alone, among = (personal_data.train(d, max_docs=40) for d in (docs, docs.union(copies)))
    assert np.allclose([*alone.token, alone.near, alone.skip], [*among.token, among.near, among.skip])


def test_personal_data_of_an_empty_table(spark):
    weights = personal_data.train(spark.createDataFrame([], DOCS))
    assert personal_data.find_personal("a@b.example.org 55", weights, 0.9) == [(0, 15, "email")]


# ---------------------------------------------------------------- packing

@pytest.fixture(scope="module")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def unpack(pieces, docs, folder: str, size: int) -> None:
    """Every document's ids lie in its pieces once, and every sequence is gapless and unpadded."""
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in docs:
        ids = np.array(full.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        at = 0
        for p in own.itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at: at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, rows in pieces.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows.length.cumsum() - rows.length == rows.offset).all()
        filled = int(rows.length.sum())
        assert filled <= size and filled & (filled - 1) == 0


def test_packing_round_trip(spark, tokenizers):
    rng = random.Random(6)
    docs = [(i, words(rng, rng.choice([0, 1, 30, 700])), rng.choice(["a", "b", None]))
            for i in range(60)]
    docs += [(100, None, "a"), (101, "", None), (102, "a<|endoftext|>b", "b"), (103, "é" * 9000, "c")]
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    out = packing.pack(frame, tokenizers, size=256, window_sequences=4).toPandas()
    unpack(out, [d[:2] for d in docs], tokenizers, 256)


def test_windows_hold_the_target_mixture(spark, tokenizers):
    rng = random.Random(7)
    docs = [(i, words(rng, 90), "web" if i % 4 else "books") for i in range(400)]
    frame = spark.createDataFrame(docs, DOCS).repartition(6)
    out = packing.pack(frame, tokenizers, size=256, window_sequences=4,
                       shares={"books": 0.5, "web": 0.5}).toPandas()
    unpack(out, [d[:2] for d in docs], tokenizers, 256)
    books = out[out.doc_id % 4 == 0].groupby(out.sequence_id // 4).length.sum()
    mixed = books.iloc[: len(books) - 1]
    assert len(mixed) > 5 and (abs(mixed / 1024 - 0.5) < 0.01).all()


def test_sources_with_equal_hashes_keep_their_own_shares(spark, tokenizers):
    few, many = (spark.range(3000).select(F.concat(F.lit("s"), "id").alias("name"))
                 .groupBy(F.pmod(F.xxhash64("name"), F.lit(packing.QUEUES)))
                 .agg(F.sort_array(F.collect_list("name")).alias("names"))
                 .where(F.size("names") > 1).first()["names"][:2])
    rng = random.Random(7)
    docs = [(i, words(rng, 90), many if i % 4 else few) for i in range(400)]
    out = packing.pack(spark.createDataFrame(docs, DOCS), tokenizers, size=256, window_sequences=4,
                       shares={few: 0.5, many: 0.5}).toPandas()
    sent = out[out.doc_id % 4 == 0].groupby(out.sequence_id // 4).length.sum()
    assert (abs(sent.iloc[:6] / 1024 - 0.5) < 0.01).all()


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n \t" * 500_000 + "b", "x" * 300_000])
def test_token_ids_of_very_long_runs(tokenizers, text):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert packing.token_ids(text, tokenizers).tolist() == [
        *full.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_packing_an_empty_table(spark, tokenizers):
    assert packing.pack(spark.createDataFrame([], DOCS), tokenizers).collect() == []


def test_features_cover_every_name():
    assert len(quality.text_features("Some text, with 3 lines\n")) == len(quality.FEATURES)
    assert all(np.isfinite(quality.text_features(t)).all() for t in (None, "", " ", "\n\n"))
    assert re.fullmatch("[a-z_]+", "".join(quality.FEATURES))
