"""Merkle manifest of a dataset: one hash that vouches for every row.

Each row is a leaf. The leaves of a group, in order of their ids, form a tree in
which every ``WIDTH`` consecutive nodes are hashed into their parent until one
node, the group's root, is left. The group roots form another tree of the same
kind, whose root stands for the dataset. A row is checked with its siblings on
the way up, without any other row.

A tree is built in aligned blocks of two levels. A block keeps each level as one
string of hex digests of fixed width: a parent is the hash of a substring, and a
node's siblings are the substrings on both sides of it. The roots of the blocks
are the nodes of the next blocks, so no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.common import running_total
from graphloom.state import materialize

#: Children of a node.
WIDTH = 16
#: Nodes in a block, two levels below its root.
BLOCK = WIDTH**2
#: Characters of a digest.
HEX = 64

def leaf_digest(values: Sequence[Column]) -> Column:
    """Hash of a row: of every value's byte count, a colon and the value, or of
    a dash where it is null."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def siblings_digest(siblings: Column) -> Column:
    """Hash of all siblings from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The dataset's root as it follows from a leaf and its siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _parents(level: Column) -> Column:
    """The level above: the hash of every run of ``WIDTH`` digests."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(WIDTH * HEX))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(WIDTH * HEX)), 256)), "")


def _climb(nodes: DataFrame, most: int, name: str) -> list[DataFrame]:
    """The blocks of all trees, from the lowest up. ``nodes`` has the columns
    ``tree``, ``place``, ``node``, ``own`` and ``of``, the number of nodes in
    the tree, which is ``most`` at most."""
    found = []
    while True:
        grouped = nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
            F.max("of").alias("of"), F.array_sort(F.collect_list(F.struct("place", "node", "own"))).alias("nodes")
        )
        # a single node is the root; one run needs one level, and more nodes two
        height = F.when(F.col("of") == 1, 0).when(F.col("of") <= WIDTH, 1).otherwise(2)
        levels = F.aggregate(
            F.slice(F.array(F.lit(1), F.lit(2)), F.lit(1), height),
            F.array(F.array_join(F.transform("nodes", lambda x: x["node"]), "")),
            lambda below, _: F.concat(below, F.array(_parents(F.element_at(below, -1)))),
        )
        blocks = grouped.select("tree", "block", "of", "nodes", levels.alias("levels"))
        found.append(materialize(nodes.sparkSession, blocks, "dataset-manifest", f"{name}-{len(found)}"))
        if most <= BLOCK:
            return found
        most = -(-most // BLOCK)
        nodes = found[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.element_at("levels", -1).alias("node"),
            F.lit(None).cast("string").alias("own"),
            F.ceil(F.col("of") / BLOCK).alias("of"),
        )


def _descend(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes of all trees with their siblings up to the dataset's root.
    ``above`` has the siblings above the root of each tree, and more columns."""
    more = [c for c in above.columns if c not in ("tree", "block", "siblings")]

    def beside(level: Column, node: Column) -> Column:
        start = node - node % WIDTH
        return F.struct(
            F.substring(level, start * HEX + 1, (node - start) * HEX).alias("left"),
            F.substring(level, (node + 1) * HEX + 1, (start + WIDTH - 1 - node) * HEX).alias("right"),
        )

    def with_siblings(x: Column) -> Column:
        at = (x["place"] % BLOCK).cast("int")
        steps = F.array(beside(F.get("levels", F.lit(0)), at), beside(F.get("levels", F.lit(1)), F.floor(at / WIDTH).cast("int")))
        return F.struct(
            x["place"].alias("place"),
            x["node"].alias("node"),
            x["own"].alias("own"),
            F.slice(steps, F.lit(1), F.size("levels") - 1).alias("inside"),
        )

    nodes = above
    for level in reversed(blocks):
        nodes = level.join(above, ["tree", "block"]).select(
            "tree", "siblings", *more, F.inline(F.transform("nodes", with_siblings))
        )
        nodes = nodes.withColumn("siblings", F.concat("inside", "siblings")).drop("inside")
        above = nodes.select("tree", F.col("place").alias("block"), "siblings", *more)
    return nodes


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    doc_id: str = "doc_id",
    group: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``(doc_id, leaf, subroot, root, siblings)`` for every row of ``docs``, and
    the columns ``carry``.

    ``leaf`` hashes the ``fields``; ``subroot`` is the root of the row's group and
    ``root`` that of the dataset. ``siblings`` has a step for each level from the
    leaf up, with the digests to the ``left`` and ``right`` of the node in its run.
    Ids ascend within a group, null ids first; rows with equal ids go by their
    leaves. Rows without a group form the first group.
    """
    spark = docs.sparkSession
    carried = F.struct(F.col(doc_id).alias("id"), *[F.col(c).alias(f"c{k}") for k, c in enumerate(carry)])
    leaves = docs.select(
        F.col(group).alias("group"),
        F.col(doc_id).alias("id"),
        leaf_digest([F.col(c) for c in fields]).alias("node"),
        carried.alias("own"),
        F.lit(1).alias("one"),
    )
    placed = running_total(leaves, ["group", "id", "node"], "one", "through", "dataset-manifest")
    sizes = placed.groupBy("group").agg(F.min("through").alias("first"), F.count("*").alias("of"))
    groups = running_total(sizes.withColumn("one", F.lit(1)), ["first"], "one", "number", "dataset-manifest")
    groups = materialize(spark, groups.drop("one"), "dataset-manifest", "groups")
    total = groups.agg(F.count("*"), F.max("of")).first()

    tree = groups.withColumnRenamed("group", "of_group")
    nodes = placed.join(tree, F.col("group").eqNullSafe(F.col("of_group"))).select(
        F.col("first").alias("tree"), (F.col("through") - F.col("first")).alias("place"), "node", "own", "of"
    )
    lower = _climb(nodes, total[1] or 0, "rows")
    subroots = lower[-1].select("tree", F.element_at("levels", -1).alias("node"))
    subroots = subroots.join(groups, F.col("tree") == F.col("first")).select(
        F.lit(0).alias("tree"), (F.col("number") - 1).alias("place"), "node", F.col("first").alias("own"), F.lit(total[0]).alias("of")
    )
    upper = _climb(subroots, total[0], "groups")

    none = F.expr("cast(array() as array<struct<left:string,right:string>>)")
    top = upper[-1].select("tree", "block", none.alias("siblings"), F.element_at("levels", -1).alias("root"))
    above = _descend(upper, top).select(
        F.col("own").alias("tree"), F.lit(0).cast("long").alias("block"), "siblings", "root", F.col("node").alias("subroot")
    )
    return _descend(lower, above).select(
        F.col("own.id").alias("doc_id"),
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        "siblings",
        *[F.col(f"own.c{k}").alias(c) for k, c in enumerate(carry)],
    )
