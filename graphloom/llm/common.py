"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.state import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fresh(df: DataFrame, stem: str) -> str:
    """A column name based on ``stem`` that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    return stem if stem not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def numbered(df: DataFrame, into: str, job: str) -> DataFrame:
    """``df`` plus the sortable column ``into``, which tells all rows apart, equal
    ones too, and is the same each time the result is read.

    A row of a plain Parquet table is known by its file and its place there, so
    the table is not copied. Other rows are numbered and written once.
    """
    plain = df._jdf.queryExecution().analyzed().children().isEmpty() and "_metadata" not in df.columns
    if plain:
        place = F.struct(
            F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
        )
        try:
            return df.select("*", place.alias(into))
        except AnalysisException:  # not read from Parquet files
            pass
    return materialize(df.sparkSession, df.withColumn(into, F.monotonically_increasing_id()), job, "rows")


def running_total(df: DataFrame, order: Sequence[str], value: str, name: str, job: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over all rows up to and with
    this one in the global order of the columns ``order`` (which must tell all
    rows apart).

    The rows are range-partitioned by ``order``. Each partition's total is one
    row of a small table, whose running sum is added to the running sum inside
    the partition, so no task ever holds the whole order.
    """
    part = fresh(df, "part")
    ranged = materialize(
        df.sparkSession,
        df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()),
        job,
        "ranged",
    )
    by_part = ranged.groupBy(part).agg(F.sum(value).alias("_sum"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, so small whatever the data
    starts = by_part.select(part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(starts), part)
        .withColumn(name, F.col("_start") + F.sum(value).over(inside))
        .drop(part, "_start")
    )


def digest(values: Column) -> Column:
    """Lowercase hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)
