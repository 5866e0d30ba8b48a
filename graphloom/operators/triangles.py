"""Triangles of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def triangles_per_vertex(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Number of triangles at each vertex that has any: ``(id, n_triangles)``.

    ``pairs`` holds distinct unordered pairs ``(a, b)`` of different vertices,
    ``degrees`` each vertex's number of pairs ``(id, n_pairs)``.

    Each pair points from the end with fewer pairs to the other one. A vertex
    then points to at most the square root of twice the number of pairs,
    however many it has, so its list of targets stays small; the targets that
    both ends of a pair share complete its triangles.
    """
    ends = pairs
    for end in ("a", "b"):
        ends = ends.join(degrees.select(F.col("id").alias(end), F.struct("n_pairs", "id").alias(f"{end}_rank")), end)
    pointed = ends.select(F.least("a_rank", "b_rank")["id"].alias("u"), F.greatest("a_rank", "b_rank")["id"].alias("v"))
    targets = pointed.groupBy("u").agg(F.collect_list("v").alias("targets"))
    both = pointed.join(targets, "u").join(
        targets.select(F.col("u").alias("v"), F.col("targets").alias("others")), "v"
    )
    shared = both.select("u", "v", F.explode(F.array_intersect("targets", "others")).alias("w"))
    corners = shared.select(F.explode(F.array("u", "v", "w")).alias("id"))
    return corners.groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
