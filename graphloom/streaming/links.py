"""Streaming in-link counts over crawl observations (table ``crawl_links``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.sinks import output_path
from graphloom.streaming.common import UpsertTable, run_available, table_stream


def stream_link_counts(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running in-link counts per target URL: ``(id, n_links, n_sources)``.

    Two streams count distinct ``link_id`` values and distinct sources per
    target. Both keep what they have seen in Spark's deduplication state, so
    redelivered links count once whatever the batches, and a batch costs what
    it brings. Each batch upserts the totals of the targets it changed; totals
    only grow, so the largest is the newest.
    """
    out = out or output_path(spark, "stream_link_counts", root)
    totals = []
    for count, seen in (("n_links", "link_id"), ("n_sources", "src_url")):
        kept = UpsertTable(f"{out}/{count}", ["id"], {count: F.max(count)})
        links = (
            table_stream(spark, root, "crawl_links", max_files_per_trigger)
            .where(F.col("dst_url").isNotNull() & (F.col("dst_url") != ""))
            .select(F.col("dst_url").alias("id"), seen)
            .dropDuplicates(["id", seen])
        )
        counts = links.groupBy("id").agg(F.count(F.lit(1)).alias(count))
        run_available(counts, out, kept.upsert, output_mode="update", name=count)
        totals.append(kept.read(spark))
    n_links, n_sources = totals
    if n_links is None or n_sources is None:
        return spark.createDataFrame([], "id string, n_links bigint, n_sources bigint")
    return n_links.join(n_sources, "id").select("id", "n_links", "n_sources")
