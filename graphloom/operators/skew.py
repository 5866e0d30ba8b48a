"""Spreading hot senders of an edge list over many partitions.

The loops that join a vertex-sized table to an edge list every round keep the
edges cached hash-partitioned by the sending end, so a round shuffles only the
vertices. A vertex holding a large share of all edges (a portal page, a
celebrity account) would then fill one partition and one task every round.
Such senders are spread instead:

* a sender is *hot* when it has more edges than an average partition holds,
  so there are never more hot senders than partitions. That bound makes the
  hot list safe to bring to the driver and broadcast;
* each edge of a hot sender gets a salt in ``0..n_salts-1`` from a hash of
  the receiving end; all other edges get salt 0;
* on the other side of the join, a hot sender's row is repeated once per
  salt, so every salted edge still meets its sender.

Results do not change; only the placement of the work does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = Sequence[str]


def salt_count(spark) -> int:
    """Salts per hot sender: the session's shuffle partition count.

    Tables kept partitioned for a loop are dealt into as many partitions by
    number, since adaptive execution merges small partitions otherwise, and a
    join would then shuffle the table again.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def hot_senders(edges: DataFrame, by: Keys, key: str, n_salts: int) -> DataFrame | None:
    """Senders ``(by..., key)`` with more than ``1 / n_salts`` of all edges, as a
    small local table, or None when there is none (one aggregation decides)."""
    per_key = edges.groupBy(*by, key).agg(F.count(F.lit(1)).alias("n"))
    return hot_keys(per_key, by, key, n_salts)


def hot_keys(per_key: DataFrame, by: Keys, key: str, n_salts: int) -> DataFrame | None:
    """Like :func:`hot_senders`, from edge counts per sender already at hand
    (``by..., key, n``)."""
    by = list(by)
    stats = per_key.agg(F.sum("n").alias("total"), F.max("n").alias("top")).first()
    total, top = stats["total"] or 0, stats["top"] or 0
    if n_salts <= 1 or top * n_salts <= total:
        return None
    # at most n_salts rows: each holds more than total / n_salts edges
    rows = per_key.where(F.col("n") * n_salts > total).select(*by, key).collect()
    schema = per_key.select(*by, key).schema
    return per_key.sparkSession.createDataFrame(rows, schema)


def _flag(df: DataFrame, hot: DataFrame, by: Keys, key: str) -> DataFrame:
    return df.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), [*by, key], "left")


def _no_salt(key: str) -> Column:
    """Always 0, but no literal: the optimizer would take a literal out of the join
    keys, and edges kept partitioned by key and salt would be shuffled again."""
    return F.pmod(F.hash(key), F.lit(1))


def salt_edges(
    edges: DataFrame, hot: DataFrame | None, by: Keys, key: str, other: str, n_salts: int
) -> DataFrame:
    """``edges`` plus ``salt``: a hash of ``other`` for hot senders, else 0."""
    if hot is None:
        return edges.withColumn("salt", _no_salt(key))
    spread = F.pmod(F.xxhash64(other), F.lit(n_salts)).cast("int")
    return _flag(edges, hot, by, key).select(
        *edges.columns, F.when(F.col("_hot"), spread).otherwise(F.lit(0)).alias("salt")
    )


def salt_senders(
    senders: DataFrame, hot: DataFrame | None, by: Keys, key: str, n_salts: int
) -> DataFrame:
    """``senders`` plus ``salt``: hot senders once per salt, the rest with 0."""
    if hot is None:
        return senders.withColumn("salt", _no_salt(key))
    every = F.sequence(F.lit(0), F.lit(n_salts - 1))
    return _flag(senders, hot, by, key).select(
        *senders.columns,
        F.explode(F.when(F.col("_hot"), every).otherwise(F.array(F.lit(0)))).alias("salt"),
    )
