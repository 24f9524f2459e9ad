"""A Merkle manifest of a dataset, with a proof for every row, by pointer jumping.

Rows are hashed to leaves.  Up to 16 neighbours at a time are hashed together until one hash per group
(such as a source) is left, and likewise over the groups until one root is left.  A row's proof is what
it takes to get from its leaf to the root: the hashes of its siblings on every level.

Proofs are not looked up level by level.  Every node starts with a pointer to its parent and the siblings
on that step.  In each round a node joins the one it points to, takes over that node's pointer and
appends its siblings, so distances double and a tree of height h takes log2(h) rounds.  Only inner
nodes jump; the up to 16 leaves of a run share their way up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.common import materialise

#: Neighbours that are hashed together.
FAN = 16
# The tree over the groups' roots; the groups' own trees count from 0.
_OVER_GROUPS = -1
_STEPS = "array<struct<left:string,right:string>>"


def sha256_text(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row's values, each as its length in UTF-8 bytes, a colon and its text; null is `-`."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return sha256_text(F.concat(*[framed(v) for v in values]))


def ranked(leaves: DataFrame) -> DataFrame:
    """Add `tree` (number of the row's group, null first), `at` (its place there) and `tree_n`.

    Rows are sorted in ranges of (group, key, leaf).  Places follow from the number of rows that each
    range has of each group, so a group that holds most rows is spread over all tasks.
    """
    in_order = materialise(
        leaves.repartitionByRange("group", "key", "leaf").sortWithinPartitions("group", "key", "leaf")
        .select("*", F.spark_partition_id().alias("range"),
                F.monotonically_increasing_id().alias("line")), "leaves")
    so_far = Window.partitionBy("group").orderBy("range")
    parts = (in_order.groupBy("range", "group")
             .agg(F.count("*").alias("n"), F.min("line").alias("first_line"))
             .select("*", F.sum("n").over(Window.partitionBy("group")).alias("tree_n"),
                     (F.sum("n").over(so_far) - F.col("n")).alias("before"),
                     (F.row_number().over(so_far) == 1).cast("long").alias("opens")))
    # Groups are counted by the range they begin in; only one row per range is ordered as a whole.
    opened = parts.groupBy("range").agg(F.sum("opens").alias("opened")).select(
        F.col("range"), (F.sum("opened").over(Window.orderBy("range")) - F.col("opened"))
        .alias("opened_before"))
    within = F.sum("opens").over(Window.partitionBy("range").orderBy("group"))
    places = parts.join(opened, "range").select(
        F.col("range").alias("of_range"), F.col("group").alias("of_group"), "tree_n",
        (F.col("before") - F.col("first_line")).alias("shift"),
        (F.col("opened_before") + within - 1).alias("tree"))
    return (in_order.join(places, (F.col("range") == F.col("of_range"))
                          & F.col("group").eqNullSafe(F.col("of_group")))
            .select("leaf", "row", "tree", "tree_n", (F.col("line") + F.col("shift")).alias("at")))


def in_runs(nodes: DataFrame, member: Column) -> DataFrame:
    """Runs of up to FAN neighbours as one row: tree, tree_n (runs in the tree), at and members."""
    return (nodes.groupBy("tree", "tree_n", F.floor(F.col("at") / FAN).alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("at", member.alias("member")))).alias("members"))
            .select("tree", F.ceil(F.col("tree_n") / FAN).alias("tree_n"), F.col("run").alias("at"),
                    F.col("members.member").alias("members")))


def step_past(hashes: Column, place: Column) -> Column:
    """The hashes of a run before and after its member at `place`, each side in one piece."""
    return F.struct(F.array_join(F.slice(hashes, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(hashes, place + 2, F.lit(FAN)), "").alias("right"))


def _node(tree, level, at) -> Column:
    return F.struct(*[F.lit(v).cast("long").alias(k) if isinstance(v, int) else v.cast("long").alias(k)
                      for k, v in (("tree", tree), ("level", level), ("at", at))])


def hashed_up(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash every tree up to one node: the tops (tree, hash), and a pointer from each node below.

    `nodes` has tree, tree_n, at and hash.  A pointer has the node, the node it points to (null for the
    top, whose hash is then in `top`), and the siblings on that step.
    """
    spark = nodes.sparkSession
    tops = nodes.where("tree_n = 1").select("tree", "hash")
    pointers = spark.createDataFrame([], f"node struct<tree:long,level:long,at:long>, "
                                         f"to struct<tree:long,level:long,at:long>, "
                                         f"steps {_STEPS}, tree long, top string")
    level = 0
    while not (nodes := nodes.where("tree_n > 1")).isEmpty():
        runs = materialise(in_runs(nodes, F.col("hash"))
                           .withColumn("hash", sha256_text(F.array_join("members", ""))), "runs")
        last = F.col("tree_n") == 1
        pointers = pointers.unionByName(
            runs.select("*", F.explode(F.sequence(F.lit(0), F.size("members") - 1)).alias("place"))
            .select(_node(F.col("tree"), level, F.col("at") * FAN + F.col("place")).alias("node"),
                    F.when(~last, _node(F.col("tree"), level + 1, F.col("at"))).alias("to"),
                    F.array(step_past(F.col("members"), F.col("place"))).alias("steps"), "tree",
                    F.when(last, F.col("hash")).alias("top")))
        nodes, level = runs.select("tree", "tree_n", "at", "hash"), level + 1
        tops = tops.unionByName(nodes.where("tree_n = 1").select("tree", "hash"))
    return tops, pointers


def followed(pointers: DataFrame) -> DataFrame:
    """All nodes with the siblings on their whole way to the root, by doubling their distance.

    Nodes that have arrived no longer look for others, so the root never is a join key.
    """
    there = pointers.where("to is null")
    going = pointers.where("to is not null")
    while not going.isEmpty():
        ahead = there.unionByName(going).select(
            F.col("node").alias("to"), F.struct("to", "steps", "top").alias("ahead"))
        moved = materialise(
            going.join(ahead, "to", "left")
            .select("node", F.col("ahead.to").alias("to"),
                    F.concat("steps", F.coalesce("ahead.steps", F.array().cast(_STEPS))).alias("steps"),
                    F.coalesce("top", "ahead.top").alias("top")), "pointers")
        there = there.unionByName(moved.where("to is null"))
        going = moved.where("to is not null")
    return there


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way."""
    return F.aggregate(steps, leaf, lambda at, step: sha256_text(F.concat(step["left"], at, step["right"])))


def proven_rows(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Add `subroot` (of the row's group), `root` and `steps` (the proof) to every row.

    `leaf` names the column with the rows' hashes.  Groups are ordered with null first, rows in a
    group by `key`, null first, and equal keys by their leaf.  `steps` has the hashes before and after the row's
    own on each level; `folded` leads from the leaf along them to the root.  A group with one row has
    that leaf as its subroot.  An empty table stays empty.  Columns of the names added are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "steps")]
    leaves = materialise(rows.select(F.col(group).alias("group"), F.col(key).alias("key"),
                                     F.col(leaf).alias("leaf"), F.struct(*kept).alias("row")), "leaves")
    hashes = F.array_join("members.leaf", "")
    # One run with one row: the group has no other, and its leaf stays as it is.
    alone = (F.col("tree_n") == 1) & (F.size("members") == 1)
    runs = in_runs(ranked(leaves), F.struct("leaf", "row"))
    runs = materialise(runs.withColumn("hash", F.when(alone, hashes).otherwise(sha256_text(hashes))),
                       "runs")

    subroots, in_groups = hashed_up(runs.select("tree", "tree_n", "at", "hash"))
    groups = subroots.count()
    top, over_groups = hashed_up(subroots.select(
        F.lit(_OVER_GROUPS).cast("long").alias("tree"), F.lit(groups).cast("long").alias("tree_n"),
        F.col("tree").alias("at"), "hash"))
    root = top.first()
    as_subroot = _node(_OVER_GROUPS, 0, F.col("tree"))
    ways = followed(in_groups.withColumn("to", F.coalesce("to", as_subroot)).drop("tree").unionByName(
        over_groups.withColumn("top", F.lit(None).cast("string")).drop("tree")))

    node = F.when(F.col("tree_n") == 1, as_subroot).otherwise(_node(F.col("tree"), 0, F.col("at")))
    own = F.when(alone, F.array().cast(_STEPS)).otherwise(
        F.array(step_past(F.col("members.leaf"), F.col("place"))))
    return (runs.withColumn("node", node).join(ways, "node", "left")
            .select("*", F.posexplode("members").alias("place", "member"))
            .select("member.row.*",
                    F.when(F.col("tree_n") == 1, F.col("hash")).otherwise(F.col("top")).alias("subroot"),
                    F.lit(root["hash"] if root else None).cast("string").alias("root"),
                    F.concat(own, F.coalesce("steps", F.array().cast(_STEPS))).alias("steps")))
