"""Building graphs from tables: edges, vertices, payloads and triplets.

Conventions used throughout the library:

* an edge frame has columns ``src`` and ``dst`` (plus optional payload);
* a vertex frame has ``id`` and ``label``;
* ``by`` names key columns that split one frame into many independent graphs
  (one per crawl, per file, per day, per generated run...). Every operator
  carries them through its joins and groupings, so many graphs are processed
  by one Spark job instead of a driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.skew import hot_senders, salt_count, salt_edges, salt_senders

Keys = Sequence[str]


def edges_from_table(df: DataFrame, src: str = "src", dst: str = "dst", by: Keys = ()) -> DataFrame:
    """A plain edge list ``(src, dst)`` from any table, dropping payload columns
    and rows with a null endpoint. Repeats are kept."""
    return df.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        *by, F.col(src).alias("src"), F.col(dst).alias("dst")
    )


def range_vertices(spark: SparkSession, n: int = 10) -> DataFrame:
    """Vertices ``0 .. n-1``, each labelled with its id."""
    return spark.range(n).select("id", F.col("id").alias("label"))


def with_edge_attr(edges: DataFrame, value: int | str = 123123) -> DataFrame:
    """Attach a constant payload ``attr`` to every edge."""
    attr = F.lit(value).cast("int") if isinstance(value, int) else F.lit(value)
    return edges.withColumn("attr", attr)


def symmetrize(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Every edge in both directions, repeats kept: the row count exactly doubles.

    A single generator (``inline``) emits both rows, so there is no union and
    no second scan of the input.
    """
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(*by, F.inline(both))


def endpoints(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Distinct endpoints ``id`` of an edge list."""
    return edges.select(*by, F.explode(F.array("src", "dst")).alias("id")).distinct()


def vertices_from_edges(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Distinct endpoints, each labelled with its own id."""
    return endpoints(edges, by).select(*by, "id", F.col("id").alias("label"))


def complete_vertices(
    vertices: DataFrame, edges: DataFrame, default: int | None = 1111, by: Keys = ()
) -> DataFrame:
    """Complete a labelled vertex table with the edge endpoints it lacks.

    Each id keeps its smallest declared label; endpoints that were never
    declared get ``default`` (null allowed); declared vertices without edges
    stay. One row per id.
    """
    declared = vertices.groupBy(*by, "id").agg(F.min("label").alias("label"))
    ends = endpoints(edges, by)
    fill = F.lit(default).cast("bigint") if default is not None else F.lit(None).cast("bigint")
    return declared.join(ends, [*by, "id"], "full").select(
        *by, "id", F.coalesce(F.col("label"), fill).alias("label")
    )


def triplets(vertices: DataFrame, edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Each edge with the labels of both ends; edges with an unlabelled end are dropped.

    A vertex with more edges than an average partition is spread over all of
    them, which takes one count per end before the join.
    """
    out = edges.select(*by, "src", "dst")
    n_salts = salt_count(edges.sparkSession)
    for end, other in (("src", "dst"), ("dst", "src")):
        labels = vertices.select(*by, F.col("id").alias(end), F.col("label").alias(f"{end}_label"))
        hot = hot_senders(edges, by, end, n_salts)
        salted = salt_edges(out, hot, by, end, other, n_salts)
        out = salted.join(salt_senders(labels, hot, by, end, n_salts), [*by, end, "salt"]).drop("salt")
    return out.select(*by, "src", "dst", "src_label", "dst_label")


def undirected_pairs(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Distinct unordered pairs ``(a, b)`` with ``a <= b``, self-pairs included."""
    return edges.select(
        *by, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def pairs_as_edges(pairs: DataFrame, by: Keys = ()) -> DataFrame:
    """Pairs ``(a, b)`` renamed to an edge list ``(src, dst)``."""
    return pairs.select(*by, F.col("a").alias("src"), F.col("b").alias("dst"))
