"""Message passing over a graph (Pregel-style supersteps) as DataFrame rounds.

``propagate`` is the general operator: given vertex values, it evaluates the
edge triplets touching a vertex that received a message in the previous
superstep, sends
messages built from Column expressions, merges them per vertex with an
aggregate, and updates the receivers. It stops when a superstep sends nothing.

All values lie in a base table, cached by vertex. A superstep writes only the
values that changed since the base was made, and shuffles only these and the
edges of the vertices that just changed. Once the changes reach a quarter of the
vertices, the next superstep writes all values as a new base.

``components_by_messages`` uses it with the smallest-seed rule: along an edge
whose ends carry different labels, the smaller label goes to the other end;
each vertex keeps the smaller of its label and its smallest message. Unlike
the join method, vertices that receive nothing keep their label, so isolated
vertices stay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import triplets
from graphloom.operators.skew import hot_senders, salt_count, salt_edges, salt_senders
from graphloom.state import RoundResult, fingerprint, plan_key, run_rounds

Keys = Sequence[str]
Send = Callable[[Column, Column], Column]


def edge_messages(trip: DataFrame, by: Keys = ()) -> DataFrame:
    """Messages ``(id, msg)`` along triplets whose labels differ: the end with
    the larger label receives the smaller one. Equal labels send nothing."""
    differ = trip.where(F.col("src_label") != F.col("dst_label"))
    return differ.select(
        *by,
        F.when(F.col("src_label") < F.col("dst_label"), F.col("dst"))
        .otherwise(F.col("src"))
        .alias("id"),
        F.least("src_label", "dst_label").alias("msg"),
    )


def apply_messages(vertices: DataFrame, messages: DataFrame, by: Keys = ()) -> DataFrame:
    """Each vertex takes the smaller of its label and its smallest message;
    vertices without messages keep their label (left join)."""
    best = messages.groupBy(*by, "id").agg(F.min("msg").alias("msg"))
    return vertices.join(best, [*by, "id"], "left").select(
        *by, "id", F.least("label", "msg").alias("label")
    )


def propagate(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    to_dst: Send | None,
    to_src: Send | None,
    merge: Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
    by: Keys = (),
    max_iterations: int | None = None,
    job: str = "propagate",
    keep_rounds: str = "last",
) -> RoundResult:
    """Spread values along edges until a superstep sends no message.

    ``vertices`` has ``id, label`` (the value). ``to_dst(src_value, dst_value)``
    and ``to_src(src_value, dst_value)`` build the message for each end of a
    triplet (null means no message). ``merge`` aggregates a vertex's messages
    (for example ``F.min``); ``update(value, merged)`` gives the new value.
    The first superstep considers every edge; later ones only edges with an
    end that received a message. The final state holds ``id, label``, and the
    trace ``n_vertices`` and ``n_active`` of each superstep.
    """
    by = list(by)
    v0 = vertices.select(*by, "id", "label")
    e0 = edges.select(*by, "src", "dst")
    sv, dv, msg = F.col("sv"), F.col("dv"), F.col("msg")
    # what the functions build tells them apart: two of them never share rounds
    sent = [send(sv, dv) for send in (to_dst, to_src) if send is not None]
    rules = [to_dst is None, to_src is None, *sent, merge(msg), update(F.col("label"), msg)]
    key = fingerprint(plan_key(v0), plan_key(e0), by, *rules)
    cached: dict[str, DataFrame] = {}
    n_salts = salt_count(spark)
    hot: dict[str, DataFrame | None] = {}
    last: dict = {}

    def edges_by(prep: dict, end: str) -> DataFrame:
        # the edge list is read every superstep: keep one copy hash-partitioned
        # by each end (hot ends salted), so finding the active edges shuffles
        # only the active set
        if end not in cached:
            other = "dst" if end == "src" else "src"
            hot[end] = hot_senders(prep["edges"], by, end, n_salts)
            salted = salt_edges(prep["edges"], hot[end], by, end, other, n_salts)
            cached[end] = salted.repartition(n_salts, *by, end, "salt").persist(StorageLevel.MEMORY_AND_DISK)
        return cached[end]

    def base_values(prep: dict) -> DataFrame:
        """All vertices with their values as of the base, the hot ones once per salt."""
        at = f"base {last['base']}"
        if at not in cached:
            for name in [n for n in cached if n.startswith("base ")]:
                cached.pop(name).unpersist()
            edges_by(prep, "src"), edges_by(prep, "dst")
            found = [h.toDF(*by, "id") for h in (hot["src"], hot["dst"]) if h is not None]
            hot["any"] = found[0].unionByName(found[-1]).distinct() if found else None
            values = salt_senders(prep["base"].select(*by, "id", F.col("label").alias("old")), hot["any"], by, "id", n_salts)
            cached[at] = values.repartition(n_salts, *by, "id", "salt").persist(StorageLevel.MEMORY_AND_DISK)
            last["n_vertices"] = prep["base"].count()
        return cached[at]

    def with_values(prep: dict, rows: DataFrame, log: DataFrame | None, name: str) -> DataFrame:
        """``rows`` (by..., id, salt, ...) with the current value of ``id`` as ``name``."""
        keys = [*by, "id", "salt"]
        known = rows.join(base_values(prep), keys)
        if log is None:
            return known.withColumnRenamed("old", name)
        changed = log.select(*by, "id", F.col("label").alias("new"), F.lit(True).alias("changed"))
        known = known.join(salt_senders(changed, hot["any"], by, "id", n_salts), keys, "left")
        return known.withColumn(name, F.when(F.col("changed"), F.col("new")).otherwise(F.col("old"))).drop("old", "new", "changed")

    def from_active(prep: dict, active: DataFrame, end: str) -> DataFrame:
        """Edges whose ``end`` is active, with its value, seen from there."""
        other = "dst" if end == "src" else "src"
        edges = edges_by(prep, end)
        senders = salt_senders(active.select(*by, F.col("id").alias(end), F.col("label").alias("mine")), hot[end], by, end, n_salts)
        return edges.join(senders, [*by, end, "salt"]).select(
            *by, F.col(end).alias("me"), F.col(other).alias("id"), "mine", F.lit(end == "src").alias("forward")
        )

    def step(state: DataFrame, k: int, prep: dict) -> DataFrame:
        base_values(prep)
        log = None if last["base"] == k - 1 else state.select(*by, "id", "label")
        active = state.where("active").select(*by, "id", "label")
        sent = from_active(prep, active, "src")
        if k > 1:  # at first every edge is seen from its source
            # edges between two active ends are seen once; no anti join, which the
            # optimizer would move down to all edges
            seen = active.select(*by, "id", F.lit(True).alias("seen"))
            back = from_active(prep, active, "dst").join(seen, [*by, "id"], "left")
            sent = sent.unionByName(back.where(F.col("seen").isNull()).drop("seen"))
        trip = with_values(prep, salt_edges(sent, hot["any"], by, "id", "me", n_salts), log, "theirs").select(
            *by,
            F.when(F.col("forward"), F.col("me")).otherwise(F.col("id")).alias("src"),
            F.when(F.col("forward"), F.col("id")).otherwise(F.col("me")).alias("dst"),
            F.when(F.col("forward"), F.col("mine")).otherwise(F.col("theirs")).alias("sv"),
            F.when(F.col("forward"), F.col("theirs")).otherwise(F.col("mine")).alias("dv"),
        )
        messages = F.array(
            *[F.struct(F.col(end).alias("id"), send(sv, dv).alias("msg")) for end, send in (("dst", to_dst), ("src", to_src)) if send]
        )
        received = trip.select(*by, F.inline(messages)).where(F.col("msg").isNotNull())
        merged = received.groupBy(*by, "id").agg(merge(msg).alias("msg"))
        changes = with_values(prep, salt_senders(merged, None, by, "id", n_salts), log, "label").select(
            *by, "id", update(F.col("label"), msg).alias("new"), F.lit(True).alias("active")
        )
        if log is None:
            return changes.select(*by, "id", F.col("new").alias("label"), "active", F.lit(last["base"]).alias("base"))
        held, now, how = log, last["base"], "full"
        if 4 * last["n_rows"] > last["n_vertices"]:
            # a new base, made of the old one and all changes
            every = salt_senders(prep["base"].select(*by, "id"), None, by, "id", n_salts)
            held, now, how = with_values(prep, every, log, "label"), k, "left"
        return held.join(changes, [*by, "id"], how).select(
            *by,
            "id",
            F.when(F.col("active"), F.col("new")).otherwise(F.col("label")).alias("label"),
            F.coalesce("active", F.lit(False)).alias("active"),
            F.lit(now).alias("base"),
        )

    def metrics(k: int) -> dict:
        return {"n_rows": F.count(F.lit(1)), "n_active": F.count_if("active"), "base": F.max("base")}

    def base(trace: list[dict]) -> int:
        # a round without rows has changed nothing since the base of the round before
        return next((t["base"] for t in reversed(trace) if t["base"] is not None), 0)

    def stop(trace: list[dict], k: int) -> bool:
        last.update(n_rows=trace[-1]["n_rows"], base=base(trace))
        return k >= 1 and trace[-1]["n_active"] == 0

    try:
        result = run_rounds(
            spark,
            job,
            key,
            lambda prep: prep["vertices"].select("*", F.lit(True).alias("active"), F.lit(0).alias("base")),
            step,
            metrics,
            stop,
            max_rounds=max_iterations,
            prepare={
                "vertices": lambda: v0.groupBy(*by, "id").agg(F.min("label").alias("label")),
                "edges": lambda: e0,
            },
            keep_rounds=keep_rounds,
            base=base,
        )
    finally:
        for df in cached.values():
            df.unpersist()
    values = result.extra["base"].select(*by, "id", "label")
    n_vertices = values.count()
    for t in result.trace:
        t["n_vertices"] = n_vertices
    if result.extra["base_round"] != result.rounds:
        changed = result.state.select(*by, "id", F.col("label").alias("new"), F.lit(True).alias("changed"))
        values = values.join(changed, [*by, "id"], "left").select(
            *by, "id", F.when(F.col("changed"), F.col("new")).otherwise(F.col("label")).alias("label")
        )
    result.state = values
    return result


def _smaller_to_larger(mine: Column, other: Column) -> Column:
    # message for the end holding ``other``: my label when it is smaller
    return F.when(mine < other, mine)


def components_by_messages_rounds(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    by: Keys = (),
    max_iterations: int | None = None,
    job: str = "components-messages",
    keep_rounds: str = "last",
) -> RoundResult:
    """Like :func:`components_by_messages`, with the trace of its supersteps:
    ``n_vertices`` and ``n_active``, the vertices that received a message."""
    return propagate(
        spark,
        vertices,
        edges,
        to_dst=lambda sv, dv: _smaller_to_larger(sv, dv),
        to_src=lambda sv, dv: _smaller_to_larger(dv, sv),
        merge=F.min,
        update=F.least,
        by=by,
        max_iterations=max_iterations,
        job=job,
        keep_rounds=keep_rounds,
    )


def components_by_messages(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    by: Keys = (),
    max_iterations: int | None = None,
    job: str = "components-messages",
) -> DataFrame:
    """Every vertex gets the smallest seed label in its component: ``(id, label)``.

    ``vertices`` must already hold every edge endpoint (see
    :func:`graphloom.operators.graph.complete_vertices`); edges to unknown
    vertices carry no messages.
    """
    result = components_by_messages_rounds(spark, vertices, edges, by, max_iterations, job)
    return result.state.select(*by, "id", "label")


def hops_from(
    spark: SparkSession, vertices: DataFrame, edges: DataFrame, start: int, job: str = "hops"
) -> DataFrame:
    """Fewest edges on any path from ``start`` to every vertex: ``(id, hops)``,
    null where there is no path. Edges are undirected."""

    def further(mine: Column, other: Column) -> Column:
        return F.when(other.isNull() | (mine + 1 < other), mine + 1)

    seeds = vertices.select("id", F.when(F.col("id") == start, F.lit(0)).alias("label"))
    result = propagate(
        spark,
        seeds,
        edges,
        to_dst=lambda sv, dv: further(sv, dv),
        to_src=lambda sv, dv: further(dv, sv),
        merge=F.min,
        update=F.least,
        job=job,
    )
    return result.state.select("id", F.col("label").alias("hops"))


def propagate_max_label(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    by: Keys = (),
    max_iterations: int | None = None,
    job: str = "propagate-max",
) -> DataFrame:
    """Every vertex gets the largest label in its component, spread with
    :func:`propagate` using ``max``."""
    result = propagate(
        spark,
        vertices,
        edges,
        to_dst=lambda sv, dv: F.when(sv > dv, sv),
        to_src=lambda sv, dv: F.when(dv > sv, dv),
        merge=F.max,
        update=F.greatest,
        by=by,
        max_iterations=max_iterations,
        job=job,
    )
    return result.state.select(*by, "id", "label")


__all__ = [
    "apply_messages",
    "components_by_messages",
    "components_by_messages_rounds",
    "edge_messages",
    "hops_from",
    "propagate",
    "propagate_max_label",
    "triplets",
]
