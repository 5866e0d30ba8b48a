"""Component labels that prove themselves.

A labelling with a spanning forest can be checked without computing components
again. Each vertex names a neighbour one step closer to its component's smallest
id. If both ends of every edge have one label, and every chain of such steps ends
at the vertex that the label names, and no vertex is smaller than its label, then
the labels are right. All of that is seen row by row, with joins alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.compare import ComponentMismatch
from graphloom.operators.graph import endpoints
from graphloom.operators.messages import propagate

#: Depth of a vertex that no step has reached yet.
FAR = 2**60


def spanning_forest(spark: SparkSession, labels: DataFrame, edges: DataFrame, job: str = "spanning-forest") -> DataFrame:
    """``labels`` with a proof: ``(id, label, parent, depth)``.

    ``labels`` names the smallest id of each vertex's component. ``parent`` is a
    neighbour whose ``depth`` is one less, null for the smallest id itself. The
    forest grows from the smallest ids outward, one step a round.
    """

    def reached(depth: Column, parent: Column, vertex: Column) -> Column:
        return F.struct(depth.alias("depth"), parent.alias("parent"), vertex.alias("vertex"))

    def step(mine: Column, other: Column) -> Column:
        depth = mine["depth"] + 1
        return F.when(depth < other["depth"], reached(depth, mine["vertex"], other["vertex"]))

    start = F.when(F.col("id") == F.col("label"), F.lit(0)).otherwise(F.lit(FAR)).cast("long")
    nobody = F.lit(None).cast(labels.schema["id"].dataType)
    grown = propagate(
        spark,
        labels.select("id", reached(start, nobody, F.col("id")).alias("label")),
        edges,
        to_dst=lambda src, dst: step(src, dst),
        to_src=lambda src, dst: step(dst, src),
        merge=F.min,
        update=F.least,
        job=job,
    )
    found = grown.state.select("id", F.col("label.parent").alias("parent"), F.col("label.depth").cast("int").alias("depth"))
    return labels.select("id", "label").join(found, "id")


def proof_faults(proof: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row of counts, all 0 exactly if ``proof`` has the right label of every
    vertex: ``n_missing`` and ``n_extra`` vertices, ``n_repeated`` rows,
    ``n_split`` edges whose ends differ in label, ``n_bad_root`` rows that are
    larger or smaller than they may be, and ``n_bad_step`` rows whose parent is no
    neighbour one step closer."""
    ids = vertices.select("id").unionByName(endpoints(edges)).distinct().withColumn("known", F.lit(True))
    rows = proof.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    present = rows.join(ids, "id", "full").agg(
        F.count_if(F.col("n").isNull()).alias("n_missing"),
        F.count_if(F.col("known").isNull()).alias("n_extra"),
        F.count_if(F.col("n") > 1).alias("n_repeated"),
    )

    ends = edges.select("src", "dst")
    for end in ("src", "dst"):
        ends = ends.join(proof.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")), end)
    split = ends.agg(F.count_if(~F.col("src_label").eqNullSafe(F.col("dst_label"))).alias("n_split"))

    is_root = F.col("parent").isNull()
    named = F.when(is_root, F.col("id").eqNullSafe(F.col("label")) & F.col("depth").eqNullSafe(F.lit(0)))
    roots = proof.agg(F.count_if(~F.coalesce(named, F.col("label") < F.col("id"), F.lit(False))).alias("n_bad_root"))

    # a step needs a row of its parent and an edge to it; either may be absent
    above = proof.select(F.col("id").alias("parent"), F.col("label").alias("above"), (F.col("depth") + 1).alias("below"))
    pairs = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    steps = proof.where(~is_root).withColumns({"a": F.least("id", "parent"), "b": F.greatest("id", "parent")})
    good = (
        steps.join(above, "parent")
        .where((F.col("label") == F.col("above")) & (F.col("depth") == F.col("below")))
        .join(pairs, ["a", "b"], "left_semi")
    )
    counted = steps.agg(F.count(F.lit(1)).alias("steps")).crossJoin(good.agg(F.count(F.lit(1)).alias("good")))
    bad_steps = counted.select(F.abs(F.col("steps") - F.col("good")).alias("n_bad_step"))
    return present.crossJoin(split).crossJoin(roots).crossJoin(bad_steps)  # one row each


def check_proof(proof: DataFrame, vertices: DataFrame, edges: DataFrame) -> dict:
    """The counts of :func:`proof_faults`; raises when any is not 0."""
    faults = proof_faults(proof, vertices, edges).first().asDict()
    if any(faults.values()):
        raise ComponentMismatch(f"the labels' proof does not hold: {faults}")
    return faults
