"""Connected components: the join method, and star contraction.

Join method (label propagation by joins). Edges are mirrored; each round
every held vertex offers its label along its edges, each vertex keeps the
smallest offer, takes the smaller of that and its own label, and a held vertex
that receives no offer from a held neighbour drops out. The loop stops after
the first round that changes no label. Afterwards, every endpoint that is not
held is added back with a filler label (1111 by default). So the result keeps
the method's quirks: isolated declared vertices are dropped, undeclared
endpoints pass no label on, and the final label is the smallest *seed*.

Star contraction (Kiveris et al., 2014): alternates large-star and small-star
steps on the edge set until every edge joins a leaf to its component's
smallest id. The number of rounds grows with log(n), not with the graph's
depth, which makes it the default for labelling by smallest id and the
independent check for the other methods.

Both loops keep their rounds in the shared checkpoint folder (see
:mod:`graphloom.state`) and accept ``by`` key columns, so many graphs (per
file, per day, per generated run) are labelled by one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import complete_vertices, endpoints, symmetrize
from graphloom.operators.skew import hot_senders, salt_count, salt_edges, salt_senders
from graphloom.state import RoundResult, fingerprint, plan_key, run_rounds

Keys = Sequence[str]

MISSING_LABEL = 1111


# --- one join-method round, as separate operators -------------------------------------------


def neighbor_labels(vertices: DataFrame, mirrored: DataFrame, by: Keys = ()) -> DataFrame:
    """Offers ``(id, msg)``: each declared vertex's label sent along each of its
    (already mirrored) edges. One row per edge, repeats kept."""
    v = vertices.select(*by, F.col("id").alias("src"), "label")
    return mirrored.join(v, [*by, "src"]).select(*by, F.col("dst").alias("id"), F.col("label").alias("msg"))


def min_messages(messages: DataFrame, by: Keys = ()) -> DataFrame:
    """The smallest message per vertex."""
    return messages.groupBy(*by, "id").agg(F.min("msg").alias("msg"))


def lower_labels(vertices: DataFrame, best: DataFrame, by: Keys = ()) -> DataFrame:
    """Each vertex takes the smaller of its label and its best offer; vertices
    without an offer are dropped (inner join). Keeps the old label as ``prev``."""
    return vertices.join(best, [*by, "id"]).select(
        *by, "id", F.least("label", "msg").alias("label"), F.col("label").alias("prev")
    )


def labels_changed(old: DataFrame, new: DataFrame, by: Keys = ()) -> DataFrame:
    """One row: how many vertices present on both sides changed label, and whether any did."""
    o = old.select(*by, "id", F.col("label").alias("old_label"))
    n = new.select(*by, "id", F.col("label").alias("new_label"))
    counted = o.join(n, [*by, "id"]).agg(
        F.count_if(F.col("old_label") != F.col("new_label")).alias("n_changed")
    )
    return counted.select(
        F.col("n_changed").cast("bigint").alias("n_changed"),
        (F.col("n_changed") > 0).alias("changed"),
    )


def components_by_join_rounds(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    by: Keys = (),
    max_iterations: int | None = None,
    job: str = "components-join",
    keep_rounds: str = "last",
) -> RoundResult:
    """Run the join method until no label changes; the state holds the
    vertices still held (``id, label, prev``). Trace rows carry ``n_vertices``
    and ``n_changed`` per round (every round with ``keep_rounds='all'``,
    also after a restart)."""
    by = list(by)
    v0 = vertices.select(*by, "id", "label")
    e0 = edges.select(*by, "src", "dst")
    key = fingerprint(plan_key(v0), plan_key(e0), by)
    cached: dict[str, DataFrame] = {}
    n_salts = salt_count(spark)
    hot: dict[str, DataFrame | None] = {}

    def offers(senders: DataFrame, prep: dict) -> DataFrame:
        # the edge list is the biggest input and is read every round: keep it
        # hash-partitioned by sender (hot senders salted), so a round
        # shuffles only the senders
        if "mirrored" not in cached:
            hot["src"] = hot_senders(prep["mirrored"], by, "src", n_salts)
            salted = salt_edges(prep["mirrored"], hot["src"], by, "src", "dst", n_salts)
            cached["mirrored"] = salted.repartition(n_salts, *by, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
        v = salt_senders(
            senders.select(*by, F.col("id").alias("src"), "label"), hot["src"], by, "src", n_salts
        )
        sent = cached["mirrored"].join(v, [*by, "src", "salt"])
        return min_messages(sent.select(*by, F.col("dst").alias("id"), F.col("label").alias("msg")), by)

    def initial(prep: dict) -> DataFrame:
        return prep["vertices"].select(*by, "id", "label", F.col("label").alias("prev"))

    def step(state: DataFrame, k: int, prep: dict) -> DataFrame:
        current = state.select(*by, "id", "label")
        if k == 1:
            return lower_labels(current, offers(current, prep), by)
        # After round 1 every held vertex has a held neighbour, so nothing is
        # dropped any more, and a neighbour whose label did not change offers
        # nothing new: only vertices changed last round send offers.
        senders = state.where(F.col("label") != F.col("prev")).select(*by, "id", "label")
        best = offers(senders, prep)
        return current.join(best, [*by, "id"], "left").select(
            *by, "id", F.least("label", "msg").alias("label"), F.col("label").alias("prev")
        )

    def metrics(k: int) -> dict:
        return {
            "n_vertices": F.count(F.lit(1)),
            "n_changed": F.count_if(F.col("label") != F.col("prev")),
        }

    def stop(trace: list[dict], k: int) -> bool:
        return k >= 1 and trace[-1]["n_changed"] == 0

    try:
        return run_rounds(
            spark,
            job,
            key,
            initial,
            step,
            metrics,
            stop,
            max_rounds=max_iterations,
            prepare={
                "vertices": lambda: v0.groupBy(*by, "id").agg(F.min("label").alias("label")),
                "mirrored": lambda: symmetrize(e0, by),
            },
            keep_rounds=keep_rounds,
        )
    finally:
        for df in cached.values():
            df.unpersist()


def components_by_join(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    missing_label: int | None = MISSING_LABEL,
    by: Keys = (),
    max_iterations: int | None = None,
    job: str = "components-join",
) -> DataFrame:
    """Label components with the join method: ``(by..., id, label)``.

    Held vertices end with the smallest seed of their component (over declared
    vertices and edges between them); every other edge endpoint gets
    ``missing_label``; declared vertices without a declared neighbour are absent.
    """
    result = components_by_join_rounds(spark, vertices, edges, by, max_iterations, job)
    held = result.state.select(*by, "id", "label")
    return complete_vertices(held, edges.select(*by, "src", "dst"), missing_label, by)


# --- star contraction ------------------------------------------------------------------------


def _with_minimum(pairs: DataFrame, end: str, hot: DataFrame | None, by: list[str], n_salts: int) -> DataFrame:
    """``pairs`` plus ``m``, the smallest ``lo`` that the vertex at ``end`` is
    the ``hi`` of (null if none). The pairs of a hot vertex are spread by salt."""
    other = "hi" if end == "lo" else "lo"
    mins = pairs.groupBy(*by, F.col("hi").alias(end)).agg(F.min("lo").alias("m"))
    salted = salt_edges(pairs, hot, by, end, other, n_salts)
    return salted.join(salt_senders(mins, hot, by, end, n_salts), [*by, end, "salt"], "left").drop("salt")


def _large_star(pairs: DataFrame, by: list[str], hot: DataFrame | None, n_salts: int) -> DataFrame:
    """Link every larger neighbour of ``u`` to the minimum of ``u`` and its neighbours."""
    known = _with_minimum(pairs, "lo", hot, by, n_salts)
    return known.select(*by, "hi", F.coalesce("m", "lo").alias("lo"))


def _small_star(pairs: DataFrame, by: list[str], hot: DataFrame | None, n_salts: int) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    linked = _with_minimum(pairs, "hi", hot, by, n_salts).select(
        *by,
        F.inline(
            F.array(
                F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")),
                F.struct(F.col("hi").alias("hi"), F.col("m").alias("lo")),
            )
        ),
    )
    return linked.where(F.col("hi") != F.col("lo"))


def is_star_forest(pairs: DataFrame, by: Keys = ()) -> bool:
    """Exact convergence test: no vertex is both a leaf (``hi``) and a centre
    (``lo``), and no leaf has two centres. Then each leaf's centre is the
    smallest id of its component."""
    by = list(by)
    roles = pairs.select(*by, F.col("hi").alias("v"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        pairs.select(*by, F.col("lo").alias("v"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    per_vertex = roles.groupBy(*by, "v").agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre"))
    bad = per_vertex.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    return bad.limit(1).count() == 0


def contraction_rounds(
    spark: SparkSession,
    edges: DataFrame,
    by: Keys = (),
    max_iterations: int | None = None,
    job: str = "components-star",
) -> RoundResult:
    """Alternate large-star and small-star until the edge set stops changing.

    State: distinct pairs ``(hi, lo)`` with ``hi > lo``. Each round's write
    also computes the pair count and an order-free checksum of the pairs; a
    round that leaves both unchanged is confirmed with the exact star test
    (:func:`is_star_forest`) before the loop ends, so the answer never rests
    on the checksum alone. As a component contracts, its pairs gather on its
    smallest id; such hubs are salted over all tasks.
    """
    by = list(by)
    n_salts = salt_count(spark)
    e0 = edges.select(*by, "src", "dst")
    key = fingerprint(plan_key(e0), by)

    def initial(prep: dict) -> DataFrame:
        return (
            e0.where(F.col("src") != F.col("dst"))
            .select(*by, F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .distinct()
        )

    def step(state: DataFrame, k: int, prep: dict) -> DataFrame:
        # the large star keeps each pair's ``hi``, so its hot ones are known from the state
        hot = {end: hot_senders(state, by, end, n_salts) for end in ("lo", "hi")}
        return _small_star(_large_star(state, by, hot["lo"], n_salts), by, hot["hi"], n_salts).distinct()

    def metrics(k: int) -> dict:
        return {
            "n_pairs": F.count(F.lit(1)),
            "checksum": F.coalesce(F.sum(F.xxhash64(*by, "hi", "lo").cast("decimal(38,0)")), F.lit(0)).cast("string"),
        }

    def stop(trace: list[dict], k: int) -> bool:
        if k == 0:
            return trace[-1]["n_pairs"] == 0
        cur, prev = trace[-1], trace[-2]
        return cur["n_pairs"] == prev["n_pairs"] and cur["checksum"] == prev["checksum"]

    return run_rounds(
        spark,
        job,
        key,
        initial,
        step,
        metrics,
        stop,
        max_rounds=max_iterations,
        confirm=lambda state: is_star_forest(state, by),
    )


def connected_components(
    spark: SparkSession,
    edges: DataFrame,
    vertices: DataFrame | None = None,
    by: Keys = (),
    max_iterations: int | None = None,
    job: str = "components-star",
) -> DataFrame:
    """Label every vertex with the smallest id in its connected component.

    Edges are undirected; repeats and self-loops change nothing. ``vertices``
    (any frame with ``id``) adds vertices without edges, which label
    themselves; their ``label`` column, if any, is ignored.
    Returns ``(by..., id, label)``.
    """
    by = list(by)
    result = contraction_rounds(spark, edges, by, max_iterations, job)
    leaves = result.state.select(*by, F.col("hi").alias("id"), F.col("lo").alias("label"))
    ids = endpoints(edges.select(*by, "src", "dst"), by)
    if vertices is not None:
        ids = ids.unionByName(vertices.select(*by, "id")).distinct()
    return ids.join(leaves, [*by, "id"], "left").select(
        *by, "id", F.coalesce("label", "id").alias("label")
    )


def component_members(labels: DataFrame, by: Keys = ()) -> DataFrame:
    """One row per label: its members (ascending, no repeats) and their number.

    The member array is the requested output; a giant component becomes one
    large row. Sizes are counted separately, never through the array.
    """
    return labels.groupBy(*by, "label").agg(
        F.sort_array(F.collect_set("id")).alias("members"),
        F.countDistinct("id").alias("size"),
    )
