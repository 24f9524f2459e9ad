"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has one bit per position of a 64-bit hash: the majority vote of the hashes of all
word shingles.  Documents are linked when their fingerprints differ in few bits.  Distinct
fingerprints are dealt into tiles, and numpy compares whole tiles by exclusive-or and bit counts,
skipping pairs of tiles whose population counts differ by more than the radius.

Two fingerprints within radius r agree on at least one of r+1 bit bands, so fingerprints meet in
tiles that share the bits of a band.  Larger tables use more and narrower bands, and tiles that
share several of them, which keeps tiles small whatever the number of fingerprints.  A crowded
tile key is split into blocks, and every pair of its blocks meets in a task of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.llm.common import materialise
from tickmill.llm.components import connected_components

BITS = 64
#: Fingerprints compared with each other at a time: the matrix of distances stays in the cache.
TILE = 512
#: The sizes of at most so many tiles (a few MB) are broadcast; more are joined by shuffling.
BROADCAST_TILES = 1 << 18


def simhash(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit fingerprint of the whole text: bit i is set if over half the shingle hashes have it.

    A-Z are lower-cased, words are separated by ASCII white space, and repeated shingles count
    again.  A text with fewer words is one shingle; null and texts without words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, seed)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle_words].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], seed)
                  for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(votes, bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int) -> Column:
    """A text column's fingerprints as signed 64-bit numbers."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64)
                         .astype(np.int64))

    return prints(F.col(text))


def _hang(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair (a, b) of points; `root` holds every point's smallest fellow."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def compare_tiles(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Links (pairs of fingerprints) that join all within `radius` bits of each other.

    Compares `left` with `right`, or with itself when `right` is None.  What is returned is a
    spanning forest of the links found: as connected as all of them, and never more rows than
    fingerprints.  Links are merged into it tile by tile, so a group of close fingerprints never
    lies in memory as all its pairs.
    """
    def by_weight(prints: np.ndarray, offset: int) -> list[tuple[np.ndarray, np.ndarray, int, int]]:
        weight = np.bitwise_count(prints).astype(np.int64)
        order = np.argsort(weight, kind="stable")
        tiles = (order[i: i + TILE] for i in range(0, len(order), TILE))
        return [(prints[t], t + offset, weight[t[0]], weight[t[-1]]) for t in tiles]

    first = by_weight(left, 0)
    second = first if right is None else by_weight(right, len(left))
    prints = left if right is None else np.concatenate([left, right])
    root = np.arange(len(prints))
    for i, (x, at_x, low_x, high_x) in enumerate(first):
        for y, at_y, low_y, high_y in (second[i:] if right is None else second):
            if low_y - high_x > radius or low_x - high_y > radius:
                continue
            a, b = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
            _hang(root, at_x[a], at_y[b])
    at = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([prints[at], prints[root[at]]], axis=1)


def tile_keys(radius: int, bits: int) -> list[list[tuple[int, int]]]:
    """Sets of bit bands (shift, width) that number about 2^bits tiles each.

    Of n bands, fingerprints within the radius agree on all but `radius` at least, so they share the
    key of at least one set of n - radius bands.  The fewest bands that give enough bits are used,
    as they make the fewest sets.
    """
    if bits <= 0:
        return [[]]
    bands = next(n for n in range(radius + 1, BITS + 1)
                 if (n - radius) * (BITS // n) >= bits or n == 2 * radius + 1)
    agree, width = bands - radius, BITS // bands
    width = min(width, -(-bits // agree))
    return [[(band * (BITS // bands), width) for band in chosen]
            for chosen in combinations(range(bands), agree)]


def fingerprint_links(prints: DataFrame, radius: int, tile_rows: int = 2048) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column `print`) within `radius` bits.

    `tile_rows` is the number of fingerprints that a tile key should gather on average.
    """
    count = prints.count()
    sets = tile_keys(radius, max(1, count // tile_rows).bit_length() - 1)
    prefix = sum(width for _, width in sets[0])

    def key(number: int, chosen: list[tuple[int, int]]) -> Column:
        value = F.lit(number).cast("long")
        for shift, width in chosen:
            band = F.shiftrightunsigned("print", shift).bitwiseAND(F.lit((1 << width) - 1))
            value = F.shiftleft(value, width).bitwiseOR(band)
        return value

    keyed = prints.select("print", F.explode(F.array(*[key(*s) for s in enumerate(sets)])).alias("tile"))
    per_key = keyed.groupBy("tile").agg(F.count("*").alias("rows"))
    block_rows = max(tile_rows, count >> prefix) * 3 // 2
    sized = per_key.select("tile", F.ceil(F.col("rows") / block_rows).cast("int").alias("blocks"))
    if len(sets) << prefix <= BROADCAST_TILES:
        sized = F.broadcast(sized)
    blocked = (keyed.join(sized, "tile")
               .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("print", "tile", F.least("own", "other").alias("block_a"),
                       F.greatest("own", "other").alias("block_b"), "own"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["print"].to_numpy().astype(np.uint64)
        side = rows["own"].to_numpy() == key[1]
        if key[1] == key[2]:
            links = compare_tiles(values, None, radius)
        else:
            links = compare_tiles(values[side], values[~side], radius)
        return pd.DataFrame(links.astype(np.int64), columns=["a", "b"])

    return blocked.groupBy("tile", "block_a", "block_b").applyInPandas(compare, "a long, b long")


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """print, root and component_id of every distinct fingerprint in `prints` (doc_id, print).

    `root` names the group and is never null; component_id is its smallest doc_id.
    """
    distinct = materialise(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")),
                           "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("print"), radius))
    rooted = (distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("print", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are in one component when links lead from one to the other; component_id is the
    smallest doc_id there.  Documents with equal fingerprints are always linked, also those
    without words (fingerprint 0).  Repeated rows stay separate rows; a component without any
    doc_id has a null component_id; an empty table gives an empty result.
    """
    marked = materialise(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("print")), "fingerprints")
    return marked.join(fingerprint_groups(marked, radius), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row of every group of near-duplicates, with all its columns: the smallest doc_id.

    Of several rows with that doc_id one stays; a row without doc_id stays only in a group that
    has no other rows.  Other columns may have any names.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "dedup_row")
    marked = materialise(docs.select(F.struct("*").alias("doc"),
                                     fingerprint("text", shingle_words).alias("print"),
                                     F.monotonically_increasing_id().alias("dedup_row")), "marked")
    prints = marked.select("doc.doc_id", "print", "dedup_row")
    grouped = materialise(prints.join(fingerprint_groups(prints, radius), "print")
                          .select("root", "doc_id", "dedup_row"), "grouped")
    first = grouped.groupBy("root").agg(F.min(row)["dedup_row"].alias("dedup_row"))
    # Joined by row and not by group, so a group of very many copies is spread over all tasks.
    # The copies are the smaller part, and written: if few, they are broadcast.
    copies = materialise(grouped.select("dedup_row").join(first, "dedup_row", "left_anti"), "copies")
    return marked.join(copies, "dedup_row", "left_anti").select("doc.*")
