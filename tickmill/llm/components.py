"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmill.llm.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) for every node of `links` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours and itself.  Links shrink to stars around the roots
    in few rounds, also for long chains.  Nodes are only aggregated (minimum per node) and joined,
    so a node with very many links is split like any skewed join key.  Self-links are dropped; an
    empty table gives an empty result.
    """
    def rehang(edges: DataFrame) -> DataFrame:
        """(node, to) pairs hung under the smallest `to` of each node."""
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        return edges.join(least, "node")

    def state(edges: DataFrame) -> tuple:
        digest = F.xxhash64("node", "to")
        return tuple(edges.agg(F.count("*"), F.bit_xor(digest),
                               F.sum(digest.cast("decimal(38,0)"))).first())

    edges = materialise(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .where(F.col("node") != F.col("to")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = (rehang(both).where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())
        small = rehang(large)
        hung = (small.where(F.col("to") != F.col("least"))
                .select(F.col("to").alias("node"), F.col("least").alias("to"))
                .union(small.select("node", F.col("least").alias("to"))).distinct())
        edges = materialise(hung, "links")
        before, now = now, state(edges)
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("root")).distinct()
    return edges.select("node", F.col("to").alias("root")).union(roots)
