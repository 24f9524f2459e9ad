"""The Merkle manifest against hash trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

from tickmill.llm import merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = doc
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                       for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top hash, and for every node the hashes before and after it on each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for way, i in zip(ways, at):
            way.append(("".join(runs[i // 16][:i % 16]), "".join(runs[i // 16][i % 16 + 1:])))
        nodes, at = [sha("".join(run)) for run in runs], [i // 16 for i in at]
    return nodes[0], ways


def brute(docs: list[tuple]) -> list[tuple]:
    groups = {}
    for doc in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, leaf_of(d, d[1]))):
        groups.setdefault(doc[3], []).append(doc)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf_of(d, d[1]) for d in groups[s]]) for s in order]
    root, tops = tree([top for top, _ in trees])
    out = []
    for source, (subroot, ways), above in zip(order, trees, tops):
        for doc, way in zip(groups[source], ways):
            text, steps = doc[1], way + above
            if doc[0] is not None and zlib.crc32(str(doc[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            at = leaf_of(doc, text)
            for left, right in steps:
                at = sha(left + at + right)
            out.append((doc[0], leaf_of(doc, doc[1]), subroot, root,
                        sha("".join(a + b for a, b in steps)), at, at == root))
    return sorted(out, key=str)


def manifest(spark, tmp_path, docs: list[tuple], schema: str = SCHEMA) -> list[tuple]:
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    return sorted((tuple(r) for r in queries.document_manifest(spark, str(tmp_path)).collect()), key=str)


def test_equals_trees_built_in_plain_python(spark, tmp_path):
    sizes = {None: 1, "a": 600, "b": 16, "Ä": 17, **{f"s{i}": i % 3 + 1 for i in range(20)}}
    docs, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            docs.append((n * 7 % 100_003, ("Text É %d" % n, "small", None, "")[n % 4], "en", source, n))
            n += 1
    found = manifest(spark, tmp_path, docs)
    assert found == brute(docs)
    assert {row[-1] for row in found} == {True, False}


def test_one_row_is_its_own_root(spark, tmp_path):
    docs = [(5, "Only One", None, None, None)]
    found = manifest(spark, tmp_path, docs)
    assert found == brute(docs)
    assert found[0][1] == found[0][2] == found[0][3]


def test_nulls_repeated_rows_and_long_texts(spark, tmp_path):
    docs = [(None, None, None, None, None)] * 3 + [(1, "X" * 3_000_000, "en", "s", 3_000_000)] * 40
    assert manifest(spark, tmp_path, docs) == brute(docs)


def test_no_rows_and_clashing_columns(spark, tmp_path):
    assert manifest(spark, tmp_path, []) == []
    rows = spark.createDataFrame([(1, "g", "x", 2, 3), (2, "g", "y", 4, 5)],
                                 "tree int, group string, leaf string, root int, at int")
    found = merkle.proven_rows(rows, "group", "tree", "leaf")
    assert found.columns == ["tree", "group", "leaf", "at", "subroot", "root", "steps"]
    assert {(r.tree, r.at, r.root) for r in found.collect()} == {(1, 3, sha("xy")), (2, 5, sha("xy"))}
