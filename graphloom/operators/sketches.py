"""Degree statistics and bounded-error summaries of link graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SKETCH_GROUPS = 32


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position``.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a merge of at most ``k`` rows per partition, so only ``k`` rows meet in
    one task; numbering runs on those ``k`` rows alone.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Distinct sources linking to each target: ``(id, in_degree)``.

    Distinct (src, dst) pairs first (a shuffle spread over both columns, so a
    hot target does not land in one task), then a partially aggregated count.
    """
    return (
        edges.select("src", "dst")
        .distinct()
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def approx_distinct(values: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct values (relative standard error ``rsd``)."""
    return values.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))


def frequent_values(values: DataFrame, column: str, support: float) -> DataFrame:
    """Values of ``column`` that hold at least ``support`` of all rows, with
    their estimated number of rows: ``(<column>, n)``.

    A frequent-items sketch per partition, merged in two steps so that no task
    receives the sketches of all partitions. An estimate is off by at most a
    twentieth of ``support`` of all rows.
    """
    tracked = int(60 / support)
    part = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part")
    sketches = values.select(part, column).groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate({column}, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("rows")
    )
    merged = sketches.agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("rows").alias("rows")
    )
    top = merged.select("rows", F.expr(f"inline(approx_top_k_estimate(sketch, {int(1 / support) + 1}))"))
    return top.where(F.col("count") >= support * F.col("rows")).select(F.col("item").alias(column), F.col("count").alias("n"))


def quantiles(values: DataFrame, column: str, probs: Sequence[float], accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles with rank error at most ``n / accuracy``: ``(q, value)``."""
    probs = [float(p) for p in probs]
    est = values.agg(F.percentile_approx(column, probs, accuracy).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "value"),
    ).select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("q"), "value")
