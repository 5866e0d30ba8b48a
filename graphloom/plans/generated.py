"""Component runs on seeded generated graphs (table ``sweep_runs``).

Each sweep run names a requested vertex count, an edge count, a labelling
method ('joins' or 'messages') and a seed. All runs are generated, labelled
and audited together: every step is keyed by ``run_id``, so the whole sweep
is a handful of Spark jobs rather than a loop of small ones. The executor
count of a run is a deployment setting and does not affect its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators import components as C
from graphloom.operators import graph as G
from graphloom.operators import messages as M
from graphloom.sources.generators import generate_edges
from graphloom.sources.tables import table
from graphloom.state import materialize, run_concurrently


def _runs(spark: SparkSession, root: str, runs: Iterable[int] | None) -> DataFrame:
    sweep = table(spark, root, "sweep_runs")
    if runs is not None:
        sweep = sweep.where(F.col("run_id").isin(list(runs)))
    return sweep.select(
        "run_id",
        "method",
        F.col("requested_vertices").alias("n"),
        F.col("requested_edges").alias("m"),
        "seed",
    )


def generated_edges(spark: SparkSession, root: str, runs: Iterable[int] | None = None) -> DataFrame:
    """The edges of every run's R-MAT graph: ``(run_id, src, dst)``. These are
    the graphs that :func:`components_generated` labels."""
    return generate_edges(_runs(spark, root, runs))


def components_generated(spark: SparkSession, root: str, runs: Iterable[int] | None = None) -> DataFrame:
    """Per run: generate its R-MAT graph, label it by the run's method, audit
    against star contraction, and summarise."""
    spec = _runs(spark, root, runs)
    edges = materialize(spark, generate_edges(spec).join(spec.select("run_id", "method"), "run_id"), "sweep", "edges")
    by = ["run_id"]
    vertices = G.vertices_from_edges(edges, by)
    methods = [r["method"] for r in spec.select("method").distinct().collect()]
    unknown = set(methods) - {"joins", "messages"}
    if unknown:
        raise ValueError(f"unknown methods: {sorted(unknown)}")
    def label_with(method: str):
        e = edges.where(F.col("method") == method).select(*by, "src", "dst")
        v = vertices.join(spec.where(F.col("method") == method).select("run_id"), "run_id")
        if method == "joins":
            return lambda: C.components_by_join(spark, v, e, by=by, job="sweep-joins")
        return lambda: M.components_by_messages(spark, v, e, by=by, job="sweep-messages")

    def independent():
        return C.connected_components(spark, edges.select(*by, "src", "dst"), by=by, job="sweep-check")

    # the methods' loops and the independent check share nothing: run them side by side
    *labelled, expected = run_concurrently(*[label_with(m) for m in sorted(methods)], independent)
    labels = labelled[0]
    for extra in labelled[1:]:
        labels = labels.unionByName(extra)
    got = labels.select(*by, "id", F.col("label").alias("got"))
    want = expected.select(*by, "id", F.col("label").alias("want"))
    audit = got.join(want, [*by, "id"], "full").groupBy(*by).agg(
        F.count_if(~F.col("got").eqNullSafe(F.col("want"))).alias("n_mismatched"),
        F.count_if(F.col("want").isNotNull()).alias("n_vertices"),
        F.countDistinct("got").alias("n_components"),
    )
    n_edges = edges.groupBy(*by).agg(F.count(F.lit(1)).alias("n_edges"))
    return spec.select("run_id", "method").join(n_edges, "run_id", "left").join(audit, "run_id", "left").select(
        "run_id",
        "method",
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce("n_vertices", F.lit(0)).cast("bigint").alias("n_vertices"),
        F.coalesce("n_components", F.lit(0)).cast("bigint").alias("n_components"),
        F.coalesce("n_mismatched", F.lit(0)).cast("bigint").alias("n_mismatched"),
    )


def generated_graph_profile(spark: SparkSession, root: str, runs: Iterable[int] | None = None) -> DataFrame:
    """Degree profile of each run's R-MAT graph beside a uniform graph of the
    same size: a skewed generator shows a far larger maximum degree and a far
    larger share of edge ends on its busiest 1% of vertices.

    Returns per run and model: vertices, edges, mean, p99 and maximum degree,
    and ``top1_share``, the share of edge ends held by the 1% of vertices
    with the highest degree.
    """
    spec = _runs(spark, root, runs)
    graphs = generate_edges(spec, "rmat").withColumn("model", F.lit("rmat")).unionByName(
        generate_edges(spec, "uniform").withColumn("model", F.lit("uniform"))
    )
    ends = graphs.select("run_id", "model", F.explode(F.array("src", "dst")).alias("id"))
    deg = ends.groupBy("run_id", "model", "id").agg(F.count(F.lit(1)).alias("degree"))
    per = deg.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        (F.sum("degree") / 2).cast("bigint").alias("n_edges"),
        F.avg("degree").alias("mean_degree"),
        F.percentile_approx("degree", 0.99, 10000).alias("p99_degree"),
        F.max("degree").alias("max_degree"),
        F.sum("degree").alias("ends"),
    )
    # the best connected hundredth, from the number of vertices of each degree
    by_degree = deg.groupBy("run_id", "model", "degree").agg(F.count(F.lit(1)).alias("n"))
    through = F.sum("n").over(Window.partitionBy("run_id", "model").orderBy(F.col("degree").desc()))
    wanted = F.greatest(F.lit(1), F.ceil(F.col("n_vertices") * 0.01))
    taken = F.least(F.col("n"), wanted - (F.col("through") - F.col("n")))
    top = (
        by_degree.withColumn("through", through)
        .join(per.select("run_id", "model", "n_vertices"), ["run_id", "model"])
        .where(taken > 0)
        .groupBy("run_id", "model")
        .agg(F.sum(F.col("degree") * taken).alias("top_ends"))
    )
    return per.join(top, ["run_id", "model"]).select(
        "run_id",
        "model",
        "n_vertices",
        "n_edges",
        "mean_degree",
        F.col("p99_degree").cast("bigint").alias("p99_degree"),
        "max_degree",
        (F.col("top_ends") / F.col("ends")).alias("top1_share"),
    )
