"""The prefix trie of many conversations, built as a burst trie.

Two conversations share a node for every turn up to which they are equal.  The trie tells how much
of a corpus of conversations is repeated from the start, such as system prompts, and how many tokens
a cache of prefixes saves.

Every turn becomes a short id.  Equal conversations are merged, and all start in one container
under the root.  A container with more sequences than allowed bursts: the turns that all of them share
become nodes, and the next turn id deals the sequences out to new containers.  What remains small is
sorted and swept into nodes, container by container, in parallel.  Sums over subtrees then travel
back up through the burst containers, of which there are few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

#: Bytes of a turn id, and the digest of no conversation ids.
TURN = 16
NOBODY = hashlib.sha256(b"").hexdigest()
# Conversation ids written into one row before their digest is taken.
_ID_BLOCK = 1 << 16
_NODES = ("head string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                "saved_tokens", "ends_sha256"]


def turn_sequences(rows: DataFrame) -> DataFrame:
    """conv_id and turns of every conversation, from rows with conv_id, turn, role and text.

    `turns` is an array of (id, bytes): a hexadecimal id of role and text, and the text's length in
    UTF-8.  Turns follow their number, null first; repeated numbers follow the id.  A null role or
    text counts as empty.  Rows without a conv_id belong to no conversation and are left out.  Texts are
    not shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"), 256)
    return (rows.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"),
                    F.struct(F.col("turn").isNotNull(), "turn",
                             F.substring(digest, 1, 2 * TURN).alias("id"),
                             F.octet_length(text).cast("long").alias("bytes")).alias("at"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("at"))
            .select("conv_id", F.transform("at", lambda t: F.struct(
                t["id"].alias("id"), t["bytes"].alias("bytes"))).alias("turns")))


def merged_copies(conversations: DataFrame) -> DataFrame:
    """One row per different sequence of turns: path, sizes, n, conv_id (the smallest) and ends.

    `path` is the turn ids in one piece, and `ends` the digest of the ascending conversation ids.
    The ids of a group are joined in blocks, and its task reads one row per block.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = (conversations
              .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"),
                      F.col("turns.bytes").alias("sizes"))
              .groupBy(F.sha2("path", 256).alias("sequence"),
                       F.floor(F.col("conv_id") / _ID_BLOCK).alias("block"))
              .agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                   F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                   F.array_join(ids, ",").alias("ids")))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, group in groupby(rows, key=lambda row: row.sequence):
            first = next(group)
            n, digest = first.n, hashlib.sha256(first.ids.encode())
            for row in group:
                n += row.n
                digest.update(b"," + row.ids.encode())
            yield pd.DataFrame([(first.path, first.sizes, n, first.conv_id, digest.hexdigest())],
                               columns=["path", "sizes", "n", "conv_id", "ends"])

    return (blocks.repartition("sequence").sortWithinPartitions("sequence", "block")
            .mapInPandas(merge, "path binary, sizes array<long>, n long, conv_id long, ends string"))


def swept_nodes(rows: list) -> list[tuple]:
    """All nodes of one container, whose rows are sorted by path; the container's own node first."""
    top = rows[0]
    depth, up, size = [top.depth], [-1], [int(top.sizes[top.depth - 1]) if top.depth else 0]
    n, first, ends, open_nodes, before = [0], [None], [NOBODY], [0], top.path
    for row in rows:
        shared, length = top.depth, len(row.sizes)
        while (shared < length and shared - top.depth < len(open_nodes) - 1
               and row.path[shared * TURN:(shared + 1) * TURN]
               == before[shared * TURN:(shared + 1) * TURN]):
            shared += 1
        del open_nodes[shared - top.depth + 1:]
        for at in range(shared, length):
            up.append(open_nodes[-1])
            open_nodes.append(len(depth))
            depth.append(at + 1)
            size.append(int(row.sizes[at]))
            n.append(0)
            first.append(None)
            ends.append(NOBODY)
        last, before = open_nodes[-1], row.path
        n[last], first[last], ends[last] = row.n, row.conv_id, row.ends
    children, leaves, saved = [0] * len(n), [0] * len(n), [0] * len(n)
    for node in range(len(n) - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (n[node] - 1) * size[node]
        if node:
            to = up[node]
            n[to] += n[node]
            first[to] = first[node] if first[to] is None else min(first[to], first[node])
            children[to] += 1
            leaves[to] += leaves[node]
            saved[to] += saved[node]
    return [(None if i else top.head, None if i else top.parent, first[i], depth[i],
             first[up[i]] if i else top.parent_conv_id, n[i], children[i], leaves[i], saved[i], ends[i])
            for i in range(len(n))]


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in _NODES.split(", ")]
    rows = (row for batch in batches for row in batch.astype(object).where(batch.notna(), None)
            .itertuples(index=False))
    held: list[tuple] = []
    for _, container in groupby(rows, key=lambda row: row.head):
        held += swept_nodes(list(container))
        if len(held) > 10_000:
            yield pd.DataFrame(held, columns=names).astype({"parent_conv_id": "Int64"})
            held = []
    yield pd.DataFrame(held, columns=names).astype({"parent_conv_id": "Int64"})


def _turn_at(path: str, i: Column) -> Column:
    return F.substring(F.col(path), i * TURN + 1, F.lit(TURN))


def oversized(members: DataFrame, container: int) -> DataFrame:
    """Containers with more than `container` sequences, and the run of turns that all share.

    The first and the last path of a container have in common what all its paths do.
    """
    full = (members.groupBy("head", "parent", "parent_conv_id", "depth")
            .agg(F.count("*").alias("load"), F.min("path").alias("low"), F.max("path").alias("high"),
                 F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"),
                 F.min_by(F.struct("sizes", "ends"), "path").alias("at_low"))
            .where(F.col("load") > container))
    length = F.floor(F.octet_length("low") / TURN).cast("int")
    same = F.transform(F.sequence("depth", length), lambda i: _turn_at("low", i) == _turn_at("high", i))
    return full.select(
        "head", "parent", "parent_conv_id", "depth", "n", "conv_id",
        (F.array_position(same, False) - 1).cast("int").alias("run"),
        F.col("at_low.sizes").alias("sizes"), length.alias("low_length"),
        F.col("at_low.ends").alias("ends"))


def burst_nodes(burst: DataFrame, tops: DataFrame) -> DataFrame:
    """Nodes of burst containers, from the sums of the containers (`tops`) that they burst into."""
    below = tops.groupBy(F.col("parent").alias("head")).agg(
        F.count("*").alias("buckets"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"))
    end = F.col("depth") + F.col("run")
    start = F.greatest("at", F.lit(1))
    repeated = F.aggregate(F.slice("sizes", start, F.greatest(end - start + 1, F.lit(0))),
                           F.lit(0).cast("long"), lambda total, size: total + size)
    top, last = F.col("at") == F.col("depth"), F.col("at") == end
    return (burst.join(below, "head")
            .select("*", F.explode(F.sequence("depth", end)).alias("at"))
            .select(F.when(top, F.col("head")).alias("head"), F.when(top, F.col("parent")).alias("parent"),
                    "conv_id", F.col("at").cast("long").alias("depth"),
                    F.when(top, F.col("parent_conv_id")).otherwise(F.col("conv_id"))
                    .alias("parent_conv_id"),
                    F.col("n").alias("n_convs"),
                    F.when(last, F.col("buckets")).otherwise(1).alias("n_children"), "n_leaves",
                    (F.col("below") + (F.col("n") - 1) * repeated).alias("saved_tokens"),
                    F.when(last & (F.col("low_length") == end), F.col("ends")).otherwise(NOBODY)
                    .alias("ends_sha256")))


def prefix_trie(conversations: DataFrame, container: int = 256) -> DataFrame:
    """All nodes of the trie of `conversations` (conv_id and turns, one row per conversation).

    A node is the first `depth` turns of its members; `conv_id` is the smallest of them, whose turn
    `depth` holds the node's text.  Each row has the parent's conv_id (null for the root), the number of
    members and of children, the leaves below (or itself), `saved_tokens` (over the subtree, a
    text's bytes for every member but the first) and a digest of the conversations that end there.
    A conversation without turns ends at the root.  An empty table gives no nodes.

    The turn ids of one conversation are held in one row.  Rounds of bursting follow the turns at
    which more than `container` different conversations part.
    """
    sequences = materialise(merged_copies(conversations), "sequences")
    nothing = F.lit(None)
    members = sequences.select(F.md5(F.lit(b"")).alias("head"), nothing.cast("string").alias("parent"),
                               nothing.cast("long").alias("parent_conv_id"),
                               F.lit(0).alias("depth"), *sequences.columns)
    bursts: list[DataFrame] = []
    settled: list[DataFrame] = []
    while not (burst := materialise(oversized(members, container), "bursts")).isEmpty():
        bursts.append(burst)
        settled.append(members.join(burst.select("head"), "head", "left_anti"))
        past = F.col("past")
        dealt = (members.drop("parent", "parent_conv_id", "depth")
                 .join(burst.select("head", F.col("conv_id").alias("parent_conv_id"),
                                    (F.col("depth") + F.col("run") + 1).alias("past")), "head")
                 .where(F.octet_length("path") >= past * TURN)
                 .select(F.md5(F.substring(F.col("path"), F.lit(1), past * TURN)).alias("head"),
                         F.col("head").alias("parent"), "parent_conv_id", past.alias("depth"),
                         *sequences.columns))
        members = materialise(dealt, "members")
    settled.append(members)

    small = settled[0]
    for more in settled[1:]:
        small = small.unionByName(more)
    nodes = materialise(small.repartition("head").sortWithinPartitions("head", "path")
                        .mapInPandas(_sweep, _NODES), "nodes")
    tops = nodes.where(F.col("head").isNotNull())
    for burst in reversed(bursts):
        above = materialise(burst_nodes(burst, tops), "nodes")
        nodes = nodes.unionByName(above)
        tops = tops.unionByName(above.where(F.col("head").isNotNull()))
    return nodes.select(*NODE_COLUMNS)
