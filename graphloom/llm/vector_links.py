"""Near-copies among vectors, found with an epsilon grid order join.

Vectors of unit length whose cosine is at least ``c`` lie within a distance of
``sqrt(2 - 2 c)``, the reach. The vectors of a label are sorted by their cells in
a grid of that width over the leading principal dimensions. Stretches of that
order are intervals with a bounding box each. The join starts with the pair of
all vectors with themselves and splits both intervals again and again; a pair of
intervals whose boxes are further apart than the reach is dropped with all that
is inside it. Spark splits down to blocks of ``block_rows`` vectors, a task then
goes on inside a pair of blocks, and what is left is compared exactly.

Equal vectors are one row with a weight during the join, so exact copies cost
nothing. A pair of blocks yields one row per vector, never its links one by one:
the number of links, and the smallest vector it is tied to.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.common import running_total
from graphloom.operators.components import connected_components
from graphloom.state import materialize

#: Intervals that Spark splits an interval of blocks into.
SPLIT = 8
#: Rows of the intervals that are compared without further splits.
LEAF = 512


def principal_axes(vectors: np.ndarray, dims: int) -> np.ndarray:
    """The leading principal directions, one a column."""
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :dims]


def merge_classes(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``low`` gives each row the smallest one of its class. Returns it with the
    classes of ``a`` and ``b`` merged pair by pair."""
    while True:
        least = np.minimum(low[a], low[b])
        before = low.copy()
        for end in (a, b):
            np.minimum.at(low, before[end], least)
            np.minimum.at(low, end, least)
        low = low[low]
        if (low == before).all():
            return low


def join_intervals(
    left: np.ndarray, right: np.ndarray, units: np.ndarray, points: np.ndarray, weights: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows ``left`` and ``right`` of ``units``, two intervals of
    the grid order or twice the same one: for each row the weight of the rows
    linked to it, and the smallest row of its class."""
    links, low = np.zeros(len(units), np.int64), np.arange(len(units))
    pending = [(left, right)]
    while pending:
        a, b = pending.pop()
        if not len(a) or not len(b):
            continue
        same = a[0] == b[0]
        gap = np.maximum(0, np.maximum(points[a].min(0) - points[b].max(0), points[b].min(0) - points[a].max(0)))
        if gap @ gap > 2 - 2 * cosine + 1e-9:
            continue
        if max(len(a), len(b)) > LEAF:
            (a1, a2), (b1, b2) = np.array_split(a, 2), np.array_split(b, 2)
            pending += [(a1, b1), (a2, b2), (a1, b2)] + ([] if same else [(a2, b1)])
            continue
        near = units[a] @ units[b].T >= cosine
        if same:
            np.fill_diagonal(near, False)
        links[a] += near @ weights[b]
        if not same:
            links[b] += near.T @ weights[a]
        i, j = np.nonzero(near & (low[a][:, None] != low[b][None, :]))
        if len(i):
            low = merge_classes(low, a[i], b[j])
    return links, low


def _boxes(df: DataFrame, keys: list[str], dims: int) -> DataFrame:
    ends = [f(f"{name}{k}").alias(f"{name}{k}") for name, f in (("low", F.min), ("high", F.max)) for k in range(dims)]
    return df.groupBy(*keys).agg(*ends)


def _block_pairs(boxes: DataFrame, n_blocks: int, dims: int, reach: float) -> DataFrame:
    """Pairs ``(tree, a, b)`` of blocks, a <= b, that may hold linked vectors."""
    levels = [boxes]
    while n_blocks > 1:
        n_blocks = -(-n_blocks // SPLIT)
        parents = levels[-1].withColumn("block", F.expr(f"block div {SPLIT}"))
        levels.append(_boxes(parents, ["tree", "block"], dims))

    def side(level: DataFrame, name: str) -> DataFrame:
        ends = [F.col(f"{end}{k}").alias(f"{name}_{end}{k}") for end in ("low", "high") for k in range(dims)]
        return level.select("tree", F.col("block").alias(name), F.expr(f"block div {SPLIT}").alias(f"{name}_in"), *ends)

    gaps = [F.greatest(F.lit(0.0), F.col(f"a_low{k}") - F.col(f"b_high{k}"), F.col(f"b_low{k}") - F.col(f"a_high{k}")) for k in range(dims)]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= reach**2 + 1e-9
    pairs = levels[-1].select("tree", F.col("block").alias("a"), F.col("block").alias("b"))
    for level in reversed(levels[:-1]):
        inside = pairs.select("tree", F.col("a").alias("a_in"), F.col("b").alias("b_in"))
        split = inside.join(side(level, "a"), ["tree", "a_in"]).join(side(level, "b"), ["tree", "b_in"])
        pairs = split.where((F.col("a") <= F.col("b")) & near).select("tree", "a", "b")
    return pairs


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    dims: int = 8,
    block_rows: int = 16_384,
    sample_rows: int = 5_000,
) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors``.

    Rows of one label are linked if the cosine of their vectors is ``cosine`` or
    more. ``n_links`` counts the other rows linked to a row, and ``component_id``
    is the smallest id reachable over links, the row's own included. A vector
    that is null, zero or holds a null or non-finite component, one without a
    label, and vectors of different length are not linked. Rows with equal ids
    each keep their row and count as rows of their own.

    The principal dimensions come from ``sample_rows`` vectors. They decide how
    much is skipped, not what is found.
    """
    spark = vectors.sparkSession
    own = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v")
    )
    own = own.withColumn("v", F.when(F.col("label").isNotNull() & _usable(F.col("v")), F.col("v")))
    distinct = own.where(F.col("v").isNotNull()).groupBy("label", "v")
    distinct = distinct.agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")).withColumn("n", F.size("v"))
    distinct = materialize(spark, distinct, "vector-links", "distinct")

    by_length: dict[int, list] = {}
    for row in distinct.select("v", F.xxhash64("v").alias("h")).orderBy("h").limit(sample_rows).collect():
        by_length.setdefault(len(row["v"]), []).append(row["v"])
    axes = {n: principal_axes(_units(np.array(found)), dims) for n, found in by_length.items()}
    reach = math.sqrt(2 - 2 * cosine)

    @F.pandas_udf("array<double>")
    def projected(v: pd.Series) -> pd.Series:
        def one(x: np.ndarray) -> np.ndarray:
            point = _units(x[None, :])[0] @ axes.get(len(x), np.eye(len(x), dims))
            return np.pad(point, (0, dims - len(point)))

        return v.map(one)

    placed = distinct.withColumn("point", projected("v"))
    placed = placed.withColumn("cells", F.transform("point", lambda x: F.floor(x / reach))).withColumn("one", F.lit(1))
    placed = materialize(
        spark, running_total(placed, ["label", "n", "cells", "v"], "one", "place", "vector-links"), "vector-links", "placed"
    )
    # a tree for each label and length; it starts at its first place
    trees = placed.groupBy("label", "n").agg(F.min("place").alias("tree"), F.count("*").alias("rows"))
    trees = materialize(spark, trees, "vector-links", "trees")
    most = trees.agg(F.max("rows")).first()[0] or 0
    inside = placed.join(trees, ["label", "n"]).select(
        "tree", F.expr(f"(place - tree) div {block_rows}").alias("block"), "place", "weight", "v", "point"
    )
    ends = [F.col("point")[k].alias(f"{name}{k}") for name in ("low", "high") for k in range(dims)]
    boxes = materialize(spark, _boxes(inside.select("tree", "block", *ends), ["tree", "block"], dims), "vector-links", "boxes")
    pairs = _block_pairs(boxes, -(-most // block_rows), dims, reach)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place", ignore_index=True)
        units, points = _units(np.stack(group["v"].to_list())), np.stack(group["point"].to_list())
        left = np.flatnonzero(group["block"] == group["a"])
        right = np.flatnonzero(group["block"] == group["b"])
        links, low = join_intervals(left, right, units, points, group["weight"].to_numpy(), cosine)
        found = np.flatnonzero(links)
        place = group["place"].to_numpy()
        return pd.DataFrame({"place": place[found], "links": links[found], "tied": place[low[found]]})

    sides = pairs.select("*", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    met = sides.join(inside, ["tree", "block"]).groupBy("tree", "a", "b")
    found = materialize(spark, met.applyInPandas(compare, "place long, links long, tied long"), "vector-links", "links")

    classes = connected_components(spark, found.select(F.col("place").alias("src"), F.col("tied").alias("dst")), job="vector-links")
    linked = found.groupBy("place").agg(F.sum("links").alias("links")).join(classes.withColumnRenamed("id", "place"), "place")
    known = placed.select("label", "v", "first", "weight", "place").join(linked.withColumnRenamed("label", "of"), "place", "left")
    known = known.withColumn("of", F.coalesce("of", "place"))
    smallest = known.groupBy("of").agg(F.min("first").alias("component_id"))
    of_vector = known.join(smallest, "of").select(
        "label", "v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    return own.join(of_vector, ["label", "v"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that no square overflows or vanishes
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
