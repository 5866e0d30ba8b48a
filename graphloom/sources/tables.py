"""Loading the graph tables a job receives.

All loaders take the folder that holds the tables (``<root>/<name>.parquet``)
and select only the columns the job needs, so the parquet scan reads no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def current_friendships(friend_edges: DataFrame) -> DataFrame:
    """Apply friendship change events as an upsert keyed by the unordered pair.

    For each pair {src, dst} the event with the latest ``event_time`` decides,
    ties going to the larger ``event_id``; exact repeated events change
    nothing, and arrival order (``ingest_time``) plays no part, so a late
    event never overrides a newer one. Returns one row per pair whose deciding
    action is 'add': ``a`` (smaller id), ``b`` (larger id), ``since``.

    The reduction is a plain ``max`` over a struct, so Spark aggregates
    partially before the shuffle; a hot account spreads over many pairs.
    """
    decided = friend_edges.groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.max(F.struct("event_time", "event_id", "action")).alias("d"))
    return decided.where(F.col("d.action") == "add").select(
        "a", "b", F.col("d.event_time").alias("since")
    )


def friend_graph(spark: SparkSession, root: str) -> DataFrame:
    """Current friendships of the tables in ``root`` as undirected pairs ``a <= b``."""
    ev = table(spark, root, "friend_edges").select(
        "src", "dst", "action", "event_time", "event_id"
    )
    return current_friendships(ev)


def account_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Declared accounts as vertices labelled with their own ids."""
    return (
        table(spark, root, "accounts")
        .select(F.col("account_id").alias("id"))
        .select("id", F.col("id").alias("label"))
    )


def snapshot_labels(spark: SparkSession, root: str, run: int) -> DataFrame:
    """(id, label) of one published labelling run, exact repeats counted once.

    A vertex appearing twice in one run with different labels keeps the smaller.
    """
    snaps = table(spark, root, "label_snapshots").select("vertex_id", "label", "run_id")
    return (
        snaps.where(F.col("run_id") == run)
        .groupBy(F.col("vertex_id").alias("id"))
        .agg(F.min("label").alias("label"))
    )


def usable_crawl_links(spark: SparkSession, root: str) -> DataFrame:
    """Crawl observations with a usable target (non-null, non-empty dst_url)."""
    links = table(spark, root, "crawl_links")
    return links.where(F.col("dst_url").isNotNull() & (F.col("dst_url") != ""))


def crawl_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed URL links ``(src, dst)`` of the crawl, repeats kept."""
    return usable_crawl_links(spark, root).select(
        F.col("src_url").alias("src"), F.col("dst_url").alias("dst")
    )
