"""Jobs over published component labelings (table ``label_snapshots``).

A labelling run is one ``run_id``; exact repeated rows count once. These jobs
seed the message method from a run, line runs up against each other or
against the current graph, and append new runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import compare as K
from graphloom.operators import components as C
from graphloom.operators import graph as G
from graphloom.operators import messages as M
from graphloom.plans.friends import _all_vertices, _edges, current_friend_graph, friend_components
from graphloom.sources.sinks import output_path, publish_table, write_table
from graphloom.sources.tables import snapshot_labels, table
from graphloom.state import fingerprint, path_exists, plan_key, try_read_parquet


def seed_from_snapshot(spark: SparkSession, root: str, run: int = 2) -> DataFrame:
    """Every account labelled from the given run, falling back to its own id."""
    accounts = table(spark, root, "accounts").select(F.col("account_id").alias("id"))
    labels = snapshot_labels(spark, root, run)
    return accounts.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def complete_vertices(spark: SparkSession, root: str, default: int | None = 1111, run: int = 2) -> DataFrame:
    """The run's labelled vertices completed with current endpoints it lacks."""
    return G.complete_vertices(snapshot_labels(spark, root, run), _edges(spark, root), default)


def triplets(spark: SparkSession, root: str, run: int = 2) -> DataFrame:
    """Current friendships with both ends' labels from the run."""
    return G.triplets(snapshot_labels(spark, root, run), _edges(spark, root))


def _seeded(spark: SparkSession, root: str, run: int) -> tuple[DataFrame, DataFrame]:
    """(vertices seeded from the run, else by id; current edges)."""
    edges = _edges(spark, root)
    ids = _all_vertices(spark, root, edges)
    seeds = ids.join(snapshot_labels(spark, root, run), "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")
    )
    return seeds, edges


def edge_messages(spark: SparkSession, root: str, run: int = 2) -> DataFrame:
    """Messages along current pairs whose seeds differ: the larger seed's end
    receives the smaller seed."""
    seeds, edges = _seeded(spark, root, run)
    return M.edge_messages(G.triplets(seeds, edges))


def apply_messages(spark: SparkSession, root: str, run: int = 2) -> DataFrame:
    """One superstep: every vertex takes the smaller of its seed and its smallest message."""
    seeds, edges = _seeded(spark, root, run)
    return M.apply_messages(seeds, M.edge_messages(G.triplets(seeds, edges)))


def components_by_messages(spark: SparkSession, root: str, run: int = 2) -> DataFrame:
    """Message passing warm-started from the run: smallest seed per component."""
    seeds, edges = _seeded(spark, root, run)
    return M.components_by_messages(spark, seeds, edges, job="friends-messages")


def message_superstep_trace(spark: SparkSession, root: str, run: int = 2) -> DataFrame:
    """Per superstep of :func:`components_by_messages`: all vertices, and those
    that received a message. The last superstep is the one in which none does."""
    seeds, edges = _seeded(spark, root, run)
    result = M.components_by_messages_rounds(spark, seeds, edges, job="friends-messages-trace", keep_rounds="all")
    rows = [(int(t["round"]), int(t["n_vertices"]), int(t["n_active"])) for t in result.trace if t["round"] >= 1]
    return spark.createDataFrame(rows, "superstep int, n_vertices bigint, n_received bigint")


def merge_label_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the label table: every vertex ever labelled with its newest label.

    Runs apply in increasing order as upserts keyed by vertex, so the newest
    run that contains a vertex decides. All of them are merged by one ``max``
    over ``run_id``, so applying a run twice changes nothing.
    """
    snaps = table(spark, root, "label_snapshots").select("vertex_id", "label", "run_id", "computed_at")
    newest = snaps.groupBy("vertex_id").agg(F.max(F.struct("run_id", "label", "computed_at")).alias("n"))
    labels = newest.select("vertex_id", "n.label", "n.run_id", "n.computed_at")
    out = out or output_path(spark, "newest_labels", root)
    return spark.read.parquet(publish_table(labels, out, plan_key(snaps)))


def compare_labels(
    spark: SparkSession, root: str, run_a: int = 1, run_b: int = 2, how: str = "inner"
) -> DataFrame:
    """Two runs lined up by vertex, with agreement."""
    return K.compare_labels(snapshot_labels(spark, root, run_a), snapshot_labels(spark, root, run_b), how)


def label_mismatches(
    spark: SparkSession, root: str, run_a: int = 1, run_b: int = 2, how: str = "inner"
) -> DataFrame:
    """Vertices whose labels differ between two runs."""
    return K.label_mismatches(
        snapshot_labels(spark, root, run_a), snapshot_labels(spark, root, run_b), how
    )


def component_counts(spark: SparkSession, root: str, run_a: int = 1, run_b: int = 2) -> DataFrame:
    """Distinct labels in each of two runs."""
    snaps = table(spark, root, "label_snapshots").select("label", "run_id")
    return K.component_counts(
        snaps.where(F.col("run_id") == run_a), snaps.where(F.col("run_id") == run_b)
    )


def verify_components(spark: SparkSession, root: str, run: int = 2, strict: bool = False) -> DataFrame:
    """Audit a run against freshly computed components of the current graph.

    With ``strict``, raises :class:`graphloom.operators.compare.ComponentMismatch`
    on any mismatched, missing or extra vertex.
    """
    audit = K.audit_labels(friend_components(spark, root), snapshot_labels(spark, root, run))
    if strict:
        K.check_audit(audit, strict=True)
    return audit


def label_drift(spark: SparkSession, root: str, run: int = 2) -> DataFrame:
    """How each vertex's label moved between the run and the current graph."""
    prev = snapshot_labels(spark, root, run).select("id", F.col("label").alias("previous"))
    cur = friend_components(spark, root).select("id", F.col("label").alias("current"))
    return prev.join(cur, "id", "full").select(
        "id",
        "previous",
        "current",
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("current").isNull(), "gone")
        .when(F.col("previous") == F.col("current"), "same")
        .otherwise("changed")
        .alias("status"),
    )


def component_merges(spark: SparkSession, root: str, run_a: int = 1, run_b: int = 2) -> DataFrame:
    """Labels of the later run whose shared vertices carried several earlier labels."""
    both = snapshot_labels(spark, root, run_a).select("id", F.col("label").alias("label_a")).join(
        snapshot_labels(spark, root, run_b).select("id", F.col("label").alias("label_b")), "id"
    )
    grouped = both.groupBy("label_b").agg(
        F.countDistinct("label_a").alias("n_labels_a"),
        F.count(F.lit(1)).alias("n_vertices"),
        F.sort_array(F.collect_set("label_a")).alias("labels_a"),
    )
    return grouped.where(F.col("n_labels_a") >= 2)


def publish_component_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily job: apply the friendship events, label the current graph and
    append the labels as a new run: ``(vertex_id, label, run_id)``.

    The given snapshots are only read. New runs live under ``out``, one folder
    a run, and continue the snapshots' run numbers. A log beside them names
    each complete run and the version of the events and accounts it was made
    from, so a rerun on the same input appends nothing and returns the last
    run, and a run that stopped half-way is written again. The drift against
    the run before is written beside the labels, also by a later rerun if a
    stop has prevented it.
    """
    out = out or output_path(spark, "component_labels", root)
    events, accounts = table(spark, root, "friend_edges"), table(spark, root, "accounts")
    source = fingerprint(plan_key(events), plan_key(accounts))
    log = try_read_parquet(spark, f"{out}/log")
    last = None if log is None else log.orderBy(F.col("run_id").desc()).first()
    if last is not None and last["source"] == source:
        run = last["run_id"]
    else:
        given = table(spark, root, "label_snapshots").agg(F.max("run_id")).first()[0] or 0
        run = 1 + max(given, last["run_id"] if last is not None else 0)
        friendships = current_friend_graph(spark, root, out=f"{out}/friendships")
        ids = accounts.select(F.col("account_id").alias("id"))
        labels = C.connected_components(spark, G.pairs_as_edges(friendships), ids, job="publish-components")
        labels.select(F.col("id").alias("vertex_id"), "label").write.mode("overwrite").parquet(_run_path(out, run))
        done = spark.range(1).select(F.lit(run).alias("run_id"), F.lit(source).alias("source"))
        done.coalesce(1).write.mode("append").parquet(f"{out}/log")
    rows = spark.read.parquet(_run_path(out, run))
    drift = f"{out}/drift/run_id={run}"
    if not path_exists(spark, f"{drift}/_SUCCESS"):
        if path_exists(spark, f"{_run_path(out, run - 1)}/_SUCCESS"):
            before = spark.read.parquet(_run_path(out, run - 1)).select(F.col("vertex_id").alias("id"), "label")
        else:
            before = snapshot_labels(spark, root, run - 1)
        write_table(label_drift_counts(before, rows.select(F.col("vertex_id").alias("id"), "label")), drift)
    return rows.select("vertex_id", "label", F.lit(run).cast("int").alias("run_id"))


def _run_path(out: str, run: int) -> str:
    return f"{out}/runs/run_id={run}"


def label_drift_counts(previous: DataFrame, current: DataFrame) -> DataFrame:
    """One row: vertices that kept, changed, gained or lost a label."""
    cmp = K.compare_labels(previous, current, "full")
    return cmp.agg(
        F.count_if(F.col("same")).alias("n_kept"),
        F.count_if(F.col("label_a").isNotNull() & F.col("label_b").isNotNull() & ~F.col("same")).alias("n_changed"),
        F.count_if(F.col("label_a").isNull()).alias("n_gained"),
        F.count_if(F.col("label_b").isNull()).alias("n_lost"),
    )
