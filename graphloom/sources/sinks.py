"""Writing results: published tables, quarantines and text reports.

A published table is replaced only when the new version is complete: each
publication writes a fresh version folder and then appends its name to the
table's version log; readers follow the log to the newest committed version,
so a failed write never hides or half-replaces the previous one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.state import fingerprint, output_base, try_read_parquet, write_traced


def output_path(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Default location of an output named ``name``.

    ``scope`` (usually the input folder) separates outputs of the same job
    over different inputs.
    """
    if scope is None:
        return f"{output_base(spark)}/{name}"
    return f"{output_base(spark)}/{name}/{fingerprint(scope)}"


def publish_table(df: DataFrame, path: str, source: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` and make it current.

    ``source`` names the input version that ``df`` is computed from. When the
    current version was already made from it, nothing is computed or written.
    Returns the folder of the current version.
    """
    spark = df.sparkSession
    current = _current_version(spark, path)
    if source is not None and current is not None and current.endswith(f"-{source}"):
        return f"{path}/version={current}"
    version = f"{int(time.time() * 1000):015d}-{source or uuid.uuid4().hex[:8]}"
    target = f"{path}/version={version}"
    df.write.mode("overwrite").parquet(target)
    spark.range(1).select(F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(
        f"{path}/_versions"
    )
    return target


def _current_version(spark: SparkSession, path: str) -> str | None:
    log = try_read_parquet(spark, f"{path}/_versions")
    return None if log is None else log.agg(F.max("version")).first()[0]


def read_published(spark: SparkSession, path: str, source: str | None = None) -> DataFrame | None:
    """The current version of a published table, or None when there is none
    (or, with ``source``, none made from that input version)."""
    version = _current_version(spark, path)
    if version is None or (source is not None and not version.endswith(f"-{source}")):
        return None
    return spark.read.parquet(f"{path}/version={version}")


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a plain parquet table (used for quarantines and audit rows)."""
    write_traced(df, path)


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row."""
    lines.select(column).write.mode("overwrite").text(path)
