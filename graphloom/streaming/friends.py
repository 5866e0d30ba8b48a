"""Streaming jobs over friendship change events (table ``friend_edges``).

Results do not depend on how the events are cut into micro-batches, on
arrival order, or on restarts: each job's state is an order-independent
reduction (a max over each pair's events, a union of components, per-event
counters), and every batch output is written idempotently by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import utc_hour_start
from graphloom.operators import components as C
from graphloom.sources.sinks import output_path
from graphloom.state import remove_own_folder
from graphloom.streaming.common import UpsertTable, read_log, run_available, table_stream

HOUR = 3_600_000_000  # microseconds


def friendship_table(out: str) -> UpsertTable:
    """The deciding event of every pair, kept by :func:`friend_graph_stream_merge`
    under ``out``. Other jobs may read it between batches."""
    return UpsertTable(f"{out}/friendships", ["a", "b"], {"decided": F.max("decided")})


def friend_graph_stream_merge(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain the current friendship table from the event stream: ``(a, b, since)``.

    Each micro-batch upserts, per unordered pair, its deciding event: the max
    of ``(event_time, event_id, action)``. A late event therefore never
    overrides a newer one, and redelivered events and replayed batches change
    nothing. Pairs whose deciding action is 'add' are current.
    """
    out = out or output_path(spark, "friend_graph_stream", root)
    events = table_stream(spark, root, "friend_edges", max_files_per_trigger).select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        F.struct("event_time", "event_id", "action").alias("decided"),
    )
    kept = friendship_table(out)
    run_available(events, out, kept.upsert)
    pairs = kept.read(spark)
    if pairs is None:
        return spark.createDataFrame([], "a bigint, b bigint, since timestamp")
    return pairs.where(F.col("decided.action") == "add").select("a", "b", F.col("decided.event_time").alias("since"))


def stream_components(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Connected components maintained as friendship additions arrive.

    Removals are ignored, so components only merge. For each micro-batch, the
    new pairs are mapped to the current labels of their ends, the components
    of that small label graph are found by star contraction, and every vertex
    whose label merged takes the smallest label of its merged group. Each
    batch writes the full label table under its batch id; the published
    labels are those of the newest batch. A run keeps at most the last two
    label tables it wrote, so storage does not grow with the batch count.
    """
    out = out or output_path(spark, "stream_components", root)
    labels_path = f"{out}/labels"
    adds = (
        table_stream(spark, root, "friend_edges", max_files_per_trigger)
        .where(F.col("action") == "add")
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    )

    written: list[int] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        log = read_log(session, labels_path)
        previous = None
        if log is not None:
            earlier = log.where(F.col("batch_id") < batch_id)
            last = earlier.agg(F.max("batch_id")).first()[0]
            if last is not None:
                previous = earlier.where(F.col("batch_id") == last).select("id", "label")
        pairs = batch.distinct().persist()
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        if previous is None:
            known = ends.select("id", F.col("id").alias("label"))
        else:
            fresh = ends.join(previous, "id", "left_anti").select("id", F.col("id").alias("label"))
            known = previous.unionByName(fresh)
        la = known.select(F.col("id").alias("a"), F.col("label").alias("la"))
        lb = known.select(F.col("id").alias("b"), F.col("label").alias("lb"))
        label_edges = (
            pairs.join(la, "a")
            .join(lb, "b")
            .where(F.col("la") != F.col("lb"))
            .select(F.col("la").alias("src"), F.col("lb").alias("dst"))
        )
        merged = C.connected_components(
            session, label_edges, job=f"stream-components-batch-{batch_id}"
        ).select(F.col("id").alias("label"), F.col("label").alias("merged"))
        relabelled = known.join(merged, "label", "left").select(
            "id", F.coalesce("merged", "label").alias("label")
        )
        relabelled.write.mode("overwrite").parquet(f"{labels_path}/batch_id={batch_id}")
        pairs.unpersist()
        # only the newest batch is read, and a replay of this batch would read
        # the one before it: older batches this run wrote are no longer needed
        for old in [b for b in written if b <= batch_id - 2]:
            remove_own_folder(session, f"{labels_path}/batch_id={old}")
            written.remove(old)
        written.append(batch_id)

    run_available(adds, out, on_batch)
    log = read_log(spark, labels_path)
    if log is None:
        return spark.createDataFrame([], "id bigint, label bigint")
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == last).select("id", "label")


def stream_hourly_friendships(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    allowed_lateness_hours: int = 6,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New friendships per UTC event-time hour, with late arrivals counted
    apart: ``(window_start, n_adds, n_dropped)``.

    An add event is on time when its ``ingest_time`` is at most its hour's
    end plus ``allowed_lateness_hours``; lateness is judged per event from its
    own timestamps, so the counts do not depend on batch boundaries.
    Redelivered events (same ``event_id``) count once, through the stream's
    deduplication state.

    Once the newest ``ingest_time`` seen has passed an hour's bound, the hour
    is emitted to ``<out>/emitted``. It is emitted again only if files out of
    order still bring on-time events for it. The returned table holds all
    hours, also those whose bound lies beyond the input.
    """
    out = out or output_path(spark, "stream_hourly_friendships", root)
    bound = F.unix_micros("window_start") + F.lit((1 + allowed_lateness_hours) * HOUR)
    adds = (
        table_stream(spark, root, "friend_edges", max_files_per_trigger)
        .where(F.col("action") == "add")
        .dropDuplicates(["event_id"])
        .select(utc_hour_start("event_time").alias("window_start"), F.unix_micros("ingest_time").alias("seen"))
        .withColumn("on_time", F.col("seen") <= bound)
    )
    hourly = adds.groupBy("window_start").agg(
        F.count_if("on_time").alias("n_adds"), F.count_if(~F.col("on_time")).alias("n_dropped"), F.max("seen").alias("seen")
    )
    # totals only grow, so the largest are the newest
    totals = {name: F.max(name) for name in ("n_adds", "n_dropped", "seen")}
    hours = UpsertTable(f"{out}/hours", ["window_start"], totals)
    emitted = UpsertTable(f"{out}/emitted", ["window_start"], {"n_adds": F.max("n_adds")})

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hours.upsert(batch, batch_id)
        session = batch.sparkSession
        known = hours.read(session, batch_id + 1)
        clock = known.agg(F.max("seen")).first()[0]
        if clock is not None:
            due = known.where(bound < clock).select("window_start", "n_adds")
            before = emitted.read(session, batch_id)
            if before is not None:
                due = due.join(before, ["window_start", "n_adds"], "left_anti")
            emitted.upsert(due, batch_id)

    run_available(hourly, out, on_batch, output_mode="update")
    known = hours.read(spark)
    if known is None:
        return spark.createDataFrame([], "window_start timestamp, n_adds bigint, n_dropped bigint")
    return known.select("window_start", "n_adds", "n_dropped")
