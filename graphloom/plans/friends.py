"""Jobs over the friendship graph (tables ``friend_edges`` and ``accounts``).

The current graph is the upsert of the change events (see
:func:`graphloom.sources.tables.current_friendships`). Vertices are the
accounts plus every endpoint of a current friendship; edges are undirected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators import compare as K
from graphloom.operators import components as C
from graphloom.operators import messages as M
from graphloom.operators.graph import complete_vertices, endpoints, pairs_as_edges, symmetrize
from graphloom.functions.columns import utc_date
from graphloom.operators.proof import check_proof, spanning_forest
from graphloom.operators.sketches import top_k
from graphloom.operators.timeline import components_over_time
from graphloom.sources.sinks import output_path, publish_table
from graphloom.sources.tables import account_vertices, friend_graph, table
from graphloom.state import materialize, plan_key, run_concurrently

MAX_ID = 9223372036854775807  # 2^63 - 1, the seed of vertices completed without a declaration


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return pairs_as_edges(friend_graph(spark, root))


def _all_vertices(spark: SparkSession, root: str, edges: DataFrame) -> DataFrame:
    """Accounts plus current endpoints, as ``id``."""
    accounts = table(spark, root, "accounts").select(F.col("account_id").alias("id"))
    return accounts.unionByName(endpoints(edges)).distinct()


def current_friend_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the current friendships ``(a, b, since)`` as a table.

    Re-applying events that were already applied changes nothing: the upsert
    is a max over each pair's events, which ignores repeats.
    """
    current = friend_graph(spark, root)
    out = out or output_path(spark, "current_friend_graph", root)
    return spark.read.parquet(publish_table(current, out, plan_key(current)))


def friendship_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the periods during which each pair were friends:
    ``(a, b, valid_from, valid_to)``, ``valid_to`` null while they still are.

    A pair's events count in the order of ``event_time`` (of several at one
    time, the one with the largest ``event_id``), whenever they arrived: a
    late event therefore corrects the periods published before.
    """
    ev = table(spark, root, "friend_edges")
    pair = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    per_time = ev.groupBy(*pair, "event_time").agg(F.max(F.struct("event_id", "action")).alias("d"))
    in_time = Window.partitionBy("a", "b").orderBy("event_time")
    states = per_time.select("a", "b", "event_time", (F.col("d.action") == "add").alias("friends"))
    # only events that change whether the pair are friends
    changes = states.withColumn("before", F.lag("friends", 1, False).over(in_time)).where("friends != before")
    periods = changes.withColumn("valid_to", F.lead("event_time").over(in_time)).where("friends")
    history = periods.select("a", "b", F.col("event_time").alias("valid_from"), "valid_to")
    out = out or output_path(spark, "friendship_history", root)
    return spark.read.parquet(publish_table(history, out, plan_key(history)))


def degrees_of_separation(spark: SparkSession, root: str, start: int | None = None) -> DataFrame:
    """Fewest friendships between ``start`` and every account or endpoint:
    ``(id, hops)``, null where no path leads. ``start`` is by default the
    vertex with the most friends, of equals the smallest id."""
    edges = materialize(spark, _edges(spark, root), "separation", "edges")
    ids = _all_vertices(spark, root, edges)
    if start is None:
        friends = edges.where("src != dst").select(F.explode(F.array("src", "dst")).alias("id"))
        degrees = friends.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        degrees = ids.join(degrees, "id", "left").select("id", F.coalesce("n", F.lit(0)).alias("n"))
        start = degrees.agg(F.max_by("id", F.struct("n", -F.col("id")))).first()[0]
        if start is None:
            return spark.createDataFrame([], "id bigint, hops int")
    return M.hops_from(spark, ids, edges, start, job="separation")


def suspension_impact(spark: SparkSession, root: str, status: str = "suspended") -> DataFrame:
    """What taking out all accounts of one status does to each component that
    holds any: ``(label, size, n_removed, n_pieces, largest_piece)``.

    A piece is a component of the vertices that remain; ``n_pieces`` and
    ``largest_piece`` are 0 where none does.
    """
    edges = materialize(spark, _edges(spark, root), "suspension", "edges")
    accounts = table(spark, root, "accounts")
    removed = accounts.where(F.col("status") == status).select(F.col("account_id").alias("id")).distinct()
    ids = _all_vertices(spark, root, edges)
    whole = C.connected_components(spark, edges, ids, job="suspension-whole")
    marked = whole.join(removed.withColumn("removed", F.lit(True)), "id", "left")
    sizes = marked.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"), F.count("removed").alias("n_removed")
    ).where(F.col("n_removed") > 0)
    kept = edges
    for end in ("src", "dst"):
        kept = kept.join(removed.withColumnRenamed("id", end), end, "left_anti")
    rest = C.connected_components(
        spark, kept.select("src", "dst"), ids.join(removed, "id", "left_anti"), job="suspension-rest"
    )
    # a piece is named by one of its vertices, which tells the component it was part of
    pieces = rest.groupBy(F.col("label").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    per_label = pieces.join(whole, "id").groupBy("label").agg(
        F.count(F.lit(1)).alias("n_pieces"), F.max("n").alias("largest_piece")
    )
    return sizes.join(per_label, "label", "left").select(
        "label",
        "size",
        "n_removed",
        F.coalesce("n_pieces", F.lit(0)).cast("bigint").alias("n_pieces"),
        F.coalesce("largest_piece", F.lit(0)).cast("bigint").alias("largest_piece"),
    )


def neighbor_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each account's label offered to every current friend, one row per mirrored edge."""
    mirrored = symmetrize(_edges(spark, root))
    return C.neighbor_labels(account_vertices(spark, root), mirrored)


def min_messages(spark: SparkSession, root: str) -> DataFrame:
    """The smallest account label offered to each vertex."""
    return C.min_messages(neighbor_labels(spark, root))


def lower_labels(spark: SparkSession, root: str) -> DataFrame:
    """One join-method round from accounts labelled with their ids."""
    best = min_messages(spark, root)
    return C.lower_labels(account_vertices(spark, root), best).select("id", "label")


def labels_changed(spark: SparkSession, root: str) -> DataFrame:
    """Whether the first join-method round changed any label."""
    return C.labels_changed(account_vertices(spark, root), lower_labels(spark, root))


def components_by_join(
    spark: SparkSession, root: str, missing_label: int | None = C.MISSING_LABEL
) -> DataFrame:
    """The join method on the current graph, seeded with account ids."""
    return C.components_by_join(
        spark, account_vertices(spark, root), _edges(spark, root), missing_label, job="friends-join"
    )


def join_round_trace(spark: SparkSession, root: str) -> DataFrame:
    """Per join-method round: vertices held and labels changed."""
    result = C.components_by_join_rounds(
        spark, account_vertices(spark, root), _edges(spark, root), job="friends-join-trace", keep_rounds="all"
    )
    rows = [
        (int(t["round"]), int(t["n_vertices"]), int(t["n_changed"]))
        for t in result.trace
        if t["round"] >= 1
    ]
    return spark.createDataFrame(rows, "round int, n_vertices bigint, n_changed bigint")


def expected_join_trace(spark: SparkSession, root: str) -> DataFrame:
    """The trace that :func:`join_round_trace` must leave, found without it.

    After ``r`` rounds a held account's label is the smallest account id within
    ``r`` hops. Message passing among the accounts that have a declared friend
    finds the same, so its receivers per superstep are the labels changed per
    round. Fails when the join method's trace differs.
    """
    accounts = account_vertices(spark, root).distinct()
    ids = accounts.select("id")
    edges = _edges(spark, root)
    for end in ("src", "dst"):
        edges = edges.join(ids.withColumnRenamed("id", end), end, "left_semi")
    edges = materialize(spark, edges.select("src", "dst"), "expected-join-trace", "edges")
    held = endpoints(edges).select("id", F.col("id").alias("label"))
    result = M.components_by_messages_rounds(spark, held, edges, job="expected-join-trace", keep_rounds="all")
    rows = [(int(t["round"]), int(t["n_vertices"]), int(t["n_active"])) for t in result.trace if t["round"] >= 1]
    traced = [tuple(r) for r in join_round_trace(spark, root).orderBy("round").collect()]
    if traced != rows:
        raise K.ComponentMismatch(f"join method's rounds {traced} differ from the expected {rows}")
    return spark.createDataFrame(rows, "round int, n_vertices bigint, n_changed bigint")


def friend_components(spark: SparkSession, root: str) -> DataFrame:
    """Smallest id per component over accounts and current endpoints."""
    edges = _edges(spark, root)
    accounts = table(spark, root, "accounts").select(F.col("account_id").alias("id"))
    return C.connected_components(spark, edges, accounts, job="friends-components")


def connected_components(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label every account and endpoint with its component's smallest id and
    publish the labels as a table."""
    labels = friend_components(spark, root)
    target = publish_table(labels, out or output_path(spark, "friend_components", root))
    return spark.read.parquet(target)


def component_proof(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish component labels with a proof, ``(id, label, parent, depth)``, and
    audit the written table; the job fails on any fault.

    Readers can repeat the audit with :func:`graphloom.operators.proof.check_proof`.
    """
    edges = materialize(spark, _edges(spark, root), "component-proof", "edges")
    ids = _all_vertices(spark, root, edges)
    labels = materialize(
        spark, C.connected_components(spark, edges, ids, job="component-proof-labels"), "component-proof", "labels"
    )
    forest = spanning_forest(spark, labels, edges, job="component-proof-forest")
    proof = spark.read.parquet(publish_table(forest, out or output_path(spark, "component_proof", root)))
    check_proof(proof, ids, edges)
    return proof


def component_members(spark: SparkSession, root: str) -> DataFrame:
    """Members and size of every component."""
    return C.component_members(friend_components(spark, root))


def component_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of components of each size."""
    sizes = friend_components(spark, root).groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components")).select(
        "size", "n_components", (F.col("size") * F.col("n_components")).alias("n_vertices")
    )


def propagate_max_label(spark: SparkSession, root: str) -> DataFrame:
    """Largest id per component, spread with the general propagation operator."""
    edges = _edges(spark, root)
    vertices = _all_vertices(spark, root, edges).select("id", F.col("id").alias("label"))
    return M.propagate_max_label(spark, vertices, edges, job="friends-max")


def compare_methods(spark: SparkSession, root: str) -> DataFrame:
    """Vertices and components found by the join, message and built-in methods
    on one completed graph (undeclared endpoints seeded with 2^63 - 1)."""
    # all three methods read the same written pairs and vertices
    edges = materialize(spark, _edges(spark, root), "compare-methods", "edges")
    completed = materialize(
        spark, complete_vertices(account_vertices(spark, root), edges, MAX_ID), "compare-methods", "vertices"
    )
    join, msgs, builtin = run_concurrently(
        lambda: C.components_by_join(spark, completed, edges, job="compare-join"),
        lambda: M.components_by_messages(spark, completed, edges, job="compare-messages"),
        lambda: C.connected_components(spark, edges, completed, job="compare-star"),
    )

    def summary(name: str, labels: DataFrame) -> DataFrame:
        return labels.agg(
            F.lit(name).alias("method"),
            F.count(F.lit(1)).alias("n_vertices"),
            F.countDistinct("label").alias("n_components"),
        )

    return summary("join", join).unionByName(summary("messages", msgs)).unionByName(
        summary("builtin", builtin)
    )


def compare_runs_with_methods(spark: SparkSession, root: str) -> DataFrame:
    """Join-method labels against smallest-id labels, vertex by vertex."""
    join = components_by_join(spark, root).select("id", F.col("label").alias("join_label"))
    builtin = friend_components(spark, root).select("id", F.col("label").alias("builtin_label"))
    return join.join(builtin, "id", "full").select(
        "id",
        "join_label",
        "builtin_label",
        F.coalesce(F.col("join_label") == F.col("builtin_label"), F.lit(False)).alias("agree"),
    )


def friend_degree_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Accounts with the most current friends (self-pairs not counted)."""
    pairs = friend_graph(spark, root).where(F.col("a") != F.col("b"))
    deg = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("degree")
    )
    return top_k(deg, k, [F.col("degree").desc(), F.col("id").asc()]).select("position", "id", "degree")


def undeclared_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints of current friendships that have no account, with their pair count."""
    pairs = friend_graph(spark, root)
    ends = pairs.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("id"))
    per_id = ends.groupBy("id").agg(F.count(F.lit(1)).alias("n_friends"))
    accounts = table(spark, root, "accounts").select(F.col("account_id").alias("id"))
    return per_id.join(accounts, "id", "left_anti")


def isolated_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts in no current friendship."""
    ends = endpoints(_edges(spark, root))
    accounts = table(spark, root, "accounts").select("account_id", "status")
    return accounts.join(ends, accounts["account_id"] == ends["id"], "left_anti")


def daily_component_counts(spark: SparkSession, root: str) -> DataFrame:
    """Components of the graph as of the end of every day of the event span.

    Each pair's state changes only on the days it has events, so the pair's
    events are turned into intervals of days during which it is current (the
    last event of a day decides that day). The intervals go to
    :func:`graphloom.operators.timeline.components_over_time`, which labels
    all days together over a segment tree of days that stores each interval
    only O(log days) times.
    """
    ev = table(spark, root, "friend_edges").select("src", "dst", "action", "event_time", "event_id")
    per_day = ev.groupBy(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        utc_date("event_time").alias("day"),
    ).agg(F.max(F.struct("event_time", "event_id", "action")).alias("d"))
    span = ev.agg(
        utc_date(F.min("event_time")).alias("first"), utc_date(F.max("event_time")).alias("last")
    ).first()
    if span["first"] is None:
        return spark.createDataFrame(
            [], "day date, n_vertices bigint, n_pairs bigint, n_components bigint, largest bigint"
        )
    first = F.lit(span["first"])
    n_days = (span["last"] - span["first"]).days + 1
    w = Window.partitionBy("a", "b").orderBy("day")
    changes = per_day.select(
        "a",
        "b",
        "day",
        (F.col("d.action") == "add").alias("on"),
        F.lead("day").over(w).alias("next_day"),
    )
    intervals = changes.where("on").select(
        "a",
        "b",
        F.datediff("day", first).alias("start"),
        F.coalesce(F.datediff("next_day", first) - 1, F.lit(n_days - 1)).alias("stop"),
    )
    counts = components_over_time(spark, intervals, n_days, job="daily-components")
    return counts.select(
        F.date_add(first, F.col("step").cast("int")).alias("day"),
        "n_vertices",
        "n_pairs",
        "n_components",
        "largest",
    )


def component_account_status(spark: SparkSession, root: str) -> DataFrame:
    """Per component of the current friendship graph: its size, its accounts
    by status, and its members without an account.

    Returns ``(label, size, n_active, n_suspended, n_deactivated, n_unknown)``;
    a component of suspended or unknown members only is a moderation lead.
    """
    labels = friend_components(spark, root)
    accounts = table(spark, root, "accounts").select(F.col("account_id").alias("id"), "status")
    joined = labels.join(accounts, "id", "left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.col("status") == "active").alias("n_active"),
        F.count_if(F.col("status") == "suspended").alias("n_suspended"),
        F.count_if(F.col("status") == "deactivated").alias("n_deactivated"),
        F.count_if(F.col("status").isNull()).alias("n_unknown"),
    )
