"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) of a ring; a row belongs to the first point
clockwise of its key's hash.  A shard takes no more rows than its capacity: rows beyond it walk
on clockwise to the next point whose shard still has room.  Capacities add up to exactly the
number of rows and differ by one at most, so the shards are balanced whatever the keys are, and a
changed number of shards moves only the rows of the changed points and of the overflow.

Rows are never gathered by key.  They are numbered in small groups (ring arc and a salt per row),
the driver sees one count per arc, and each arc's rows are dealt out as ranges of their numbers.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

CELLS = 1 << 16
SALTS = 1024


class Share(NamedTuple):
    """Rows first..end-1 of an arc go to a shard, in slots from `slot` on."""

    arc: int
    first: int
    end: int
    shard: int
    slot: int


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order; a taken cell gives way to the next."""
    if shards < 1 or shards * virtual_nodes > CELLS:
        raise ValueError(f"the ring has room for 1 to {CELLS} virtual nodes")
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            cell = zlib.crc32(f"{shard}/{node}".encode()) % CELLS
            while cell in taken:
                cell = (cell + 1) % CELLS
            taken[cell] = shard
    return sorted(taken.items())


def deal_arcs(counts: dict[int, int], owners: list[int], shards: int) -> list[Share]:
    """Which rows of each arc go where, from the number of rows per arc.

    Points first take their own arc's rows while their shard has room; what is left of an arc
    then walks clockwise.
    """
    total = sum(counts.values())
    free = [total // shards + (s < total % shards) for s in range(shards)]
    slots = [0] * shards
    shares: list[Share] = []

    def take(arc: int, first: int, left: int, shard: int) -> int:
        n = min(left, free[shard])
        if n:
            shares.append(Share(arc, first, first + n, shard, slots[shard]))
            free[shard] -= n
            slots[shard] += n
        return n

    waiting = []
    for arc, n in sorted(counts.items()):
        kept = take(arc, 0, n, owners[arc])
        if kept < n:
            waiting.append((arc, kept, n))
    for arc, first, n in waiting:
        at = arc
        while first < n:
            at = (at + 1) % len(owners)
            first += take(arc, first, n - first, owners[at])
    return shares


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = 128) -> DataFrame:
    """Add `shard` (0 to shards-1) and `slot` (gapless from 0 in each shard) to every row.

    Row counts of the shards differ by one at most, also when one key holds most rows.  A null
    key hashes like any other value; repeated rows are separate rows; an empty table stays empty.
    Clashing columns named `shard` or `slot` are replaced.
    """
    spark = rows.sparkSession
    points = ring_points(shards, virtual_nodes)
    owners = [shard for _, shard in points]
    arcs, arc = [], 0
    for cell in range(CELLS):
        while arc < len(points) and points[arc][0] < cell:
            arc += 1
        arcs.append((cell, arc % len(points)))
    cells = spark.createDataFrame(arcs, "ring_cell int, ring_arc int")

    placed = materialise(
        rows.drop("shard", "slot")
        .withColumn("ring_cell", F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int"))
        .withColumn("ring_row", F.monotonically_increasing_id())
        .withColumn("ring_salt", F.pmod(F.xxhash64("ring_row"), F.lit(SALTS)).cast("int"))
        .join(F.broadcast(cells), "ring_cell"), "ring")
    # At most arcs x SALTS groups, whatever the number of rows.
    groups = placed.groupBy("ring_arc", "ring_salt").agg(F.count("*").alias("ring_n"))
    before = F.sum("ring_n").over(Window.partitionBy("ring_arc").orderBy("ring_salt")
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = groups.select("ring_arc", "ring_salt", (before - F.col("ring_n")).alias("ring_from"))
    per_arc = {r[0]: r[1] for r in placed.groupBy("ring_arc").count().collect()}
    shares = spark.createDataFrame(
        deal_arcs(per_arc, owners, shards),
        "share_arc int, first long, end long, shard int, first_slot long")

    in_group = Window.partitionBy("ring_arc", "ring_salt").orderBy("ring_row")
    numbered = (placed.join(starts, ["ring_arc", "ring_salt"])
                .withColumn("ring_at", F.col("ring_from") + F.row_number().over(in_group) - 1))
    return (numbered.join(F.broadcast(shares),
                          (F.col("ring_arc") == F.col("share_arc"))
                          & (F.col("ring_at") >= F.col("first")) & (F.col("ring_at") < F.col("end")))
            .withColumn("slot", F.col("first_slot") + F.col("ring_at") - F.col("first"))
            .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot"))
