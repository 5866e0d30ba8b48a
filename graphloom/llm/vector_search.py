"""Approximate nearest neighbours: stable projections searched with a kd-tree.

Every vector is projected to a few dimensions with a Gaussian matrix. Gaussian
projections are stable: the squared projected distance of two vectors is their
squared distance times a chi-square variable. A kd-tree over the projections
yields its leaves in order of their distance from a projected query; the
vectors in them are verified with their exact distances. The search stops once
the next leaf is so far away that a vector closer than the k-th best would
have been seen already with probability ``confidence``.

Vectors are dealt into shards of bounded size with a tree each, and queries
into blocks. Each pair of a shard and a block is one task, which keeps the
best ``k`` per query; the best of those over all shards are the result.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64


def chi_square_quantile(p: float, freedom: int) -> float:
    """By Wilson and Hilferty's cube-root approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(p) * math.sqrt(spread)) ** 3


class ProjectedTree:
    """A kd-tree over projected vectors, kept as its leaves and their boxes."""

    def __init__(self, vectors: np.ndarray, dims: int = 8, seed: int = 11):
        self.vectors = vectors
        self.matrix = np.random.default_rng(seed).standard_normal((vectors.shape[1], dims))
        self.dims = dims
        points = vectors @ self.matrix
        self.leaves: list[np.ndarray] = []
        pending = [np.arange(len(vectors))]
        while pending:
            rows = pending.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            widest = int(np.ptp(points[rows], axis=0).argmax())
            rows = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
            pending += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        self.low = np.array([points[r].min(axis=0) for r in self.leaves])
        self.high = np.array([points[r].max(axis=0) for r in self.leaves])

    def nearest(self, query: np.ndarray, k: int, ids: np.ndarray, own: int, reach: float) -> list[tuple[float, int]]:
        """The ``k`` nearest rows found, as (distance, id); ties go to the
        smaller id. ``reach`` is the chi-square value of the stopping test."""
        point = query @ self.matrix
        outside = np.maximum(0, np.maximum(self.low - point, point - self.high))
        away = (outside**2).sum(axis=1)
        best: list[tuple[float, int]] = []
        for leaf in np.argsort(away, kind="stable"):
            if len(best) == k and away[leaf] > reach * best[-1][0] ** 2:
                break
            rows = self.leaves[leaf]
            rows = rows[ids[rows] != own]
            gaps = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            if len(best) == k:
                rows, gaps = rows[gaps <= best[-1][0]], gaps[gaps <= best[-1][0]]
            if len(rows):
                nearest: dict[int, float] = {}
                for gap, i in sorted(best + list(zip(gaps.tolist(), ids[rows].tolist(), strict=True))):
                    nearest.setdefault(i, gap)
                    if len(nearest) == k:
                        break
                best = [(gap, i) for i, gap in nearest.items()]
        return best


def search(
    vectors: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    dims: int = 8,
    confidence: float = 0.97,
    shard_rows: int = 20_000,
    block_rows: int = 2_000,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` its
    ``k`` nearest found among ``vectors``, other than rows with its own id.

    ``score`` is the Euclidean distance in double precision. Ties go to the
    smaller id. Ids that repeat, in either table, stand for all their vectors:
    each query id gets ``k`` different neighbours, scored by the closest pair.
    Vectors that are null, all zero or hold a null or non-finite
    component take no part, nor do rows without an id. Only vectors of equal
    length are compared.
    """

    def usable(df: DataFrame) -> DataFrame:
        own = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return own.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).withColumn("n", F.size("v"))

    every, asked = usable(vectors), usable(queries)
    n_shards = max(1, math.ceil(every.count() / shard_rows))
    n_blocks = max(1, math.ceil(asked.count() / block_rows))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    reach = chi_square_quantile(confidence, dims)

    def best(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            ids = rows["id"].to_numpy()
            tree = ProjectedTree(np.stack(rows["v"].to_list()), dims)
            for own, query in zip(asked["id"].tolist(), asked["v"], strict=True):
                found += [(own, i, gap) for gap, i in tree.nearest(query, k, ids, own, reach)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["n", "shard", "block"]
    near = (
        dealt(every, "shard", n_shards, "block", n_blocks)
        .groupBy(*keys)
        .cogroup(dealt(asked, "block", n_blocks, "shard", n_shards).groupBy(*keys))
        .applyInPandas(best, "query_id long, vec_id long, score double")
    )
    near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
