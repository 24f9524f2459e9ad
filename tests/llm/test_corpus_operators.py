"""Duplicates, repeated passages, benchmark passages and URL trust against brute-force versions.

All texts, hosts and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tickmill.llm import components, contamination, near_dedup, suffix_dedup, url_trust

DOCS = "doc_id long, text string"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(n))


# ---------------------------------------------------------------- near duplicates

def slow_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: list[int], radius: int) -> list[int]:
    """Index of the smallest member of each fingerprint's component."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and root[j] > root[i]:
                    root[j], changed = root[i], True
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [sentence(rng, n) for n in (0, 1, 2, 3, 4, 5, 40, 400)]
    long = texts[-1].split()
    for at in range(12):
        texts.append(" ".join(long[:at * 9] + ["new"] + long[at * 9 + 1:]))
    texts += [None, "", " \t\n", texts[6].upper().replace("É", "é"), *[texts[6]] * 5]
    rows = list(enumerate(texts, start=10))
    out = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3))
    prints = [slow_simhash(t) for t in texts]
    roots = slow_components(prints, 4)
    assert sorted(map(tuple, out.collect())) == sorted(
        (i, f"{p:016x}", r + 10) for (i, _), p, r in zip(rows, prints, roots))


@pytest.mark.parametrize("tile_rows", [2048, 16, 4])
def test_links_connect_all_within_the_radius(spark, tile_rows):
    rng = random.Random(tile_rows)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:20]:
        for _ in range(6):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = near_dedup.fingerprint_links(spark.createDataFrame(signed, "print long"), 4, tile_rows)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    expected = slow_components(prints, 4)
    got = [roots.get(s[0], s[0]) for s in signed]
    assert len(set(zip(got, expected))) == len(set(got)) == len(set(expected))


@pytest.mark.parametrize("radius, bits", [(4, 0), (4, 7), (4, 12), (4, 13), (4, 20), (4, 27), (4, 32),
                                          (1, 30), (0, 16)])
def test_close_fingerprints_share_a_tile(radius, bits):
    rng = random.Random(bits)
    sets = near_dedup.tile_keys(radius, bits)
    assert all(bits <= sum(width for _, width in chosen) < bits + len(chosen) + 1 for chosen in sets)
    for _ in range(2000):
        changed = sum(1 << at for at in rng.sample(range(64), radius))
        assert any(all(not changed >> shift & (1 << width) - 1 for shift, width in chosen)
                   for chosen in sets)


def test_links_in_tiles_of_several_bands(spark, monkeypatch):
    keys = near_dedup.tile_keys
    monkeypatch.setattr(near_dedup, "tile_keys", lambda radius, bits: keys(radius, 20))
    test_links_connect_all_within_the_radius(spark, 8)


def test_keep_first_of_each_group(spark):
    rng = random.Random(8)
    a, b = sentence(rng, 50), sentence(rng, 50)
    rows = [(3, a, 1), (2, a, 2), (2, a, 3), (None, a, 4), (None, b, 5), (7, None, 6), (9, "", 7)]
    kept = near_dedup.keep_first(spark.createDataFrame(rows, DOCS + ", print int")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text) == sorted([(2, a), (0, b)])
    assert len(kept) == 3 and kept[0].asDict().keys() == {"doc_id", "text", "print"}
    assert near_dedup.keep_first(spark.createDataFrame([], DOCS)).collect() == []


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame(chain + star + [(5, 5), (3, 2)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert components.connected_components(links.where("false")).collect() == []


# ---------------------------------------------------------------- repeated passages

def slow_removal(rows: list[tuple[int, str | None]], length: int) -> list[tuple]:
    seen: dict[bytes, tuple] = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for at in range(len(b) - length + 1):
            key, here = b[at: at + length], (i is None, i or 0, at)
            seen[key] = min(seen.get(key, here), here)
    out = []
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for at in range(len(b) - length + 1):
            if seen[b[at: at + length]] < (i is None, i or 0, at):
                gone[at: at + length] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((i, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repeated_passages_equal_brute_force(spark, partitions):
    rng = random.Random(11)
    shared = [sentence(rng, 60) for _ in range(3)]
    rows = [(i, sentence(rng, 30) + rng.choice(shared)[rng.randrange(40):] + sentence(rng, 20))
            for i in range(60)]
    rows += [(100, "x" * 700), (101, "ab" * 300), (102, "é" * 50), (103, "é" * 50), (104, None),
             (105, ""), (106, "x" * 99), (107, rows[3][1]), (3, rows[3][1]), (4, rows[7][1]),
             (None, rows[5][1]), (None, "x" * 150), (108, shared[0] * 3)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = suffix_dedup.remove_repeated(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert sorted(map(tuple, got), key=str) == slow_removal(rows, 100)


def test_repeated_passages_of_an_empty_table(spark):
    assert suffix_dedup.remove_repeated(spark.createDataFrame([], DOCS)).collect() == []


# ---------------------------------------------------------------- benchmark passages

def benchmark_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def slow_hits(text: str | None, items: list[tuple], size: int) -> tuple[int, set[int], set]:
    words, hit, found = benchmark_words(text), set(), set()
    for item_id, item in items:
        terms = benchmark_words(item)
        n = min(size, len(terms))
        for at in range(len(terms) - n + 1 if terms else 0):
            for start in range(len(words) - n + 1):
                if words[start: start + n] == terms[at: at + n]:
                    hit |= set(range(start, start + n))
                    found.add(item_id)
    return len(words), hit, found


def test_contamination_equals_brute_force(spark):
    rng = random.Random(21)
    items = [(i, sentence(rng, n)) for i, n in enumerate([25, 14, 10, 9, 3, 1])]
    items += [(6, None), (7, "... !"), (0, items[0][1]), (1, sentence(rng, 12)),
              (8, "a a a a a a a a a a a a")]
    docs = [(i, sentence(rng, 30)) for i in range(15)]
    for at, (_, item) in enumerate(items[:6], start=20):
        docs.append((at, f"{sentence(rng, 7)}, {item.upper().replace('É', 'é')}! {sentence(rng, 4)}"))
    first = items[0][1].split()
    docs += [(30, " ".join(first[:9])), (31, " ".join(first[5:17])), (32, " ".join(first[2:15] * 2)),
             (33, None), (34, ""), (35, "a " * 500), (None, items[1][1]), (31, items[2][1])]
    out = contamination.contaminated_words(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_words, sorted(r.hit_words), sorted(r.hit_items))
                  for r in out.collect()), key=str)
    expected = []
    for i, text in docs:
        n, hit, found = slow_hits(text, items, 10)
        expected.append((i, n, sorted(hit), sorted(found)))
    assert got == sorted(expected, key=str)


def test_contamination_without_items(spark):
    docs = spark.createDataFrame([(1, "some words here")], DOCS)
    row = contamination.contaminated_words(docs, spark.createDataFrame([], "item_id long, text string"))
    assert [(r.n_words, r.hit_words, r.hit_items) for r in row.collect()] == [(3, [], [])]


def slow_near(text: str | None, item: str, size: int, slop: int) -> bool:
    """Whether a window of the item stands in order in a slightly longer stretch of the text."""
    words, terms = benchmark_words(text), benchmark_words(item)
    need = min(size, len(terms))
    length = need + need * slop // size
    for at in range(len(words) if need else 0):
        for start in range(len(terms) - need + 1):
            stretch = iter(words[at:at + length])
            if all(term in stretch for term in terms[start:start + need]):
                return True
    return False


def test_near_matches_equal_brute_force(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, n)) for i, n in enumerate([12, 30, 4, 7, 2, 1, 15, 0])]
    rows = [(100, " ".join(["so"] * 30)), (101, None), (102, "")]
    for doc_id in range(90):
        words = sentence(rng, 15).split()
        for word in rng.choice(items)[1].split():
            words += [word] + ["new"] * (rng.random() < 0.2) + ["other"] * (rng.random() < 0.1)
        rows.append((doc_id, " ".join(words)))
    items.append((9, "so so so so so so so so so so so"))
    found = contamination.contaminated_words(spark.createDataFrame(rows, DOCS), spark.createDataFrame(
        items, "item_id long, text string"), 10, slop=3).collect()
    expected = {doc_id: {i for i, item in items if slow_near(text, item, 10, 3)} for doc_id, text in rows}
    assert {r.doc_id: set(r.near_items) for r in found} == expected
    assert all(set(r.hit_items) <= set(r.near_items) for r in found)
    assert sum(len(r.near_items) > len(r.hit_items) for r in found) > 5


def test_a_passage_with_a_word_added_in_every_window(spark):
    passage = [f"w{i}" for i in range(40)]
    longer = " ".join(word + " also" * (i % 8 == 4) for i, word in enumerate(passage))
    docs = spark.createDataFrame([(1, f"before {longer} after"), (2, "w1 w5 w9 and w30")], DOCS)
    items = spark.createDataFrame([(5, " ".join(passage))], "item_id long, text string")
    rows = contamination.contaminated_words(docs, items, 10, slop=3).orderBy("doc_id").collect()
    assert [(r.hit_words, r.near_items) for r in rows] == [([], [5]), ([], [])]


# ---------------------------------------------------------------- URL trust

RULES = [url_trust.Rule("block", "bad.example", "/"), url_trust.Rule("allow", "good.example", "/"),
         url_trust.Rule("block", "good.example", "/ads/")]


def test_rules_and_link_graph(spark):
    def page(*hosts: str) -> str:
        return "".join(f'<a href="https://{h}/x">x</a> <a href="/own">y</a>' for h in hosts)

    rows = [(1, "http://Good.example/a?b", page("friend.example")),
            (2, "http://good.example/ads/1", None),
            (3, "https://sub.bad.example/", page("friend.example")),
            (4, "http://friend.example/p#q", page("far.example")),
            (5, "http://spam.example", page("sub.bad.example", "spam.example")),
            (6, "http://far.example/", ""), (7, None, None), (8, "no scheme", page("bad.example")),
            (9, "http://good.example/a", page("friend.example")),
            (10, "http://notbad.example/", None), (10, "http://notbad.example/", None)]
    out = url_trust.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), RULES)
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in out.collect())
    assert got == [
        (1, "good.example", "/a", "good.example/", "allow"),
        (2, "good.example", "/ads/1", "good.example/ads/", "block"),
        (3, "sub.bad.example", "/", "bad.example/", "block"),
        (4, "friend.example", "/p", None, "allow"), (5, "spam.example", "", None, "block"),
        (6, "far.example", "/", None, "allow"), (7, "", "", None, "allow"),
        (8, "", "", None, "allow"), (9, "good.example", "/a", "good.example/", "allow"),
        (10, "notbad.example", "/", None, "allow"), (10, "notbad.example", "/", None, "allow")]


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = ["bad.example", *(f"h{i}.example" for i in range(20))]
    rows = [(i, f"http://{host}/", f'<a href="http://{hosts[max(0, i - 1)]}/">x</a>')
            for i, host in enumerate(hosts)]
    out = url_trust.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), RULES)
    assert {r.page_id for r in out.collect() if r.verdict == "block"} == set(range(21))


def test_spread_equals_power_iteration(spark):
    rng = np.random.default_rng(3)
    links = {(int(a), int(b)) for a, b in rng.integers(0, 12, (40, 2)) if a != b}
    frame = spark.createDataFrame([("w", str(a), str(b)) for a, b in links],
                                  "walk string, source string, target string")
    seeds = spark.createDataFrame([("w", "0", 1.0), ("w", "5", 2.0)],
                                  "walk string, host string, weight double")
    start = np.zeros(12)
    start[[0, 5]] = 0.15, 0.3
    score = start
    for _ in range(300):
        passed = np.zeros(12)
        for a, b in links:
            passed[b] += 0.85 * score[a] / sum(x == a for x, _ in links)
        score = start + passed
    got = {int(r.host): r.score for r in url_trust.spread(frame, seeds, tolerance=1e-10).collect()}
    assert all(abs(got.get(i, 0) - s) < 1e-9 for i, s in enumerate(score))
