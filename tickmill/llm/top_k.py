"""Exact top-k search by inner product with MaxScore pruning over vector shards.

Components become integers, so scores are exact.  A query is a list of terms (one per
dimension); a term's bound is the most it can add to a score within a shard.  Terms with the
largest bounds are essential: they are added up for every vector of the shard.  The others are
probed in order of their bounds, and only for vectors that can still reach the k-th best score.
Every shard yields its best k per query, and a window over these merges the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

HIT_SCHEMA = "query_row long, query_id long, vec_id long, score long"
PROBE = 8


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, v (the components as floor(scale * x)) and row, which tells repeated ids apart.

    Left out are null vectors, vectors with a null or non-finite component, and null ids.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    return materialise(usable.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        F.monotonically_increasing_id().alias("row")), "vectors")


def _matrix(lists: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(lists), width), np.int64)
    for i, v in enumerate(lists):
        out[i, : len(v)] = v
    return out


def max_score(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, others: np.ndarray,
              high: np.ndarray, low: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a shard; of equal scores the smaller ids.

    `others` marks the candidates; `high` and `low` are each dimension's extremes in the shard.
    """
    bound = np.maximum(query * high, query * low)
    order = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
    live = np.flatnonzero(others)
    first = live[: 8 * k]
    floor = -np.inf
    if len(first) >= k:
        floor = np.sort(vectors[first] @ query)[-k]
    # Essential terms: without them no vector reaches the floor.
    at = max(PROBE, int(np.searchsorted(-rest, -floor, side="right")) if np.isfinite(floor) else 0)
    at = min(at, len(order), 4 * PROBE)
    part = vectors[:, order[:at]] @ query[order[:at]]
    part = part[live]
    while True:
        keep = part + rest[at] >= floor
        live, part = live[keep], part[keep]
        if at == len(order):
            break
        terms = order[at: at + PROBE]
        part = part + vectors[np.ix_(live, terms)] @ query[terms]
        at += len(terms)
    best = np.lexsort((ids[live], -part))[:k]
    return ids[live[best]], part[best]


def _search(k: int):
    def shard(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({c: [] for c in ("query_row", "query_id", "vec_id", "score")},
                                dtype="int64")
        width = max(queries.v.map(len).max(), vectors.v.map(len).max())
        q, x = _matrix(queries.v, width), _matrix(vectors.v, width)
        ids, rows = vectors.vec_id.to_numpy(), vectors.row.to_numpy()
        if width and float(np.abs(q).max()) * float(np.abs(x).max()) * width < 2.0 ** 53:
            q, x = q.astype(np.float64), x.astype(np.float64)  # exact here, and faster
        high, low = x.max(axis=0), x.min(axis=0)
        found = [max_score(v, x, ids, rows != own, high, low, k)
                 for own, v in zip(queries.row.to_numpy(), q)]
        sizes = [len(i) for i, _ in found]
        return pd.DataFrame({
            "query_row": np.repeat(queries.row.to_numpy(), sizes),
            "query_id": np.repeat(queries.vec_id.to_numpy(), sizes),
            "vec_id": np.concatenate([i for i, _ in found]),
            "score": np.concatenate([s for _, s in found]).astype("int64")})

    return shard


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, shard_rows: int = 2048,
                 query_rows: int = 4096) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors.

    Both frames come from `integer_vectors`, and the queries may be rows of `vectors`: a query's
    own row is no candidate, other rows with its id are.  Shorter vectors count as padded with
    zeros.  A query with fewer than k candidates gets all of them; empty tables give an empty
    result.
    """
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // query_rows) or 1
    dealt = vectors.select(
        "vec_id", "v", "row", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select(
        "vec_id", "v", "row", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    # Written, since Spark takes away the searched columns when only some of the result is read.
    hits = materialise(asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
                       .applyInPandas(_search(k), HIT_SCHEMA), "shard-hits")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
