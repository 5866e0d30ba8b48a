"""Reconciling component labelings: line-ups, mismatches, counts and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = Sequence[str]


def compare_labels(a: DataFrame, b: DataFrame, how: str = "inner", by: Keys = ()) -> DataFrame:
    """Line up two labelings ``(id, label)`` by vertex.

    ``how='inner'`` keeps ids on both sides, ``'full'`` ids on either side
    (the missing label is null). ``same`` is true only when both labels are
    present and equal.
    """
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    la = a.select(*by, "id", F.col("label").alias("label_a"))
    lb = b.select(*by, "id", F.col("label").alias("label_b"))
    return la.join(lb, [*by, "id"], how).select(
        *by,
        "id",
        "label_a",
        "label_b",
        F.coalesce(F.col("label_a") == F.col("label_b"), F.lit(False)).alias("same"),
    )


def label_mismatches(a: DataFrame, b: DataFrame, how: str = "inner", by: Keys = ()) -> DataFrame:
    """Vertices whose labels differ (with ``how='full'``, also those on one side only)."""
    return compare_labels(a, b, how, by).where(~F.col("same")).select(*by, "id", "label_a", "label_b")


def component_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: the number of distinct labels on each side.

    Both counts come from one aggregation over the tagged union of the two
    sides, so there is no join of two single-row frames.
    """
    tagged = a.select(F.lit("a").alias("side"), "label").unionByName(
        b.select(F.lit("b").alias("side"), "label")
    )
    distinct = tagged.distinct()
    return distinct.agg(
        F.count_if(F.col("side") == "a").cast("bigint").alias("n_a"),
        F.count_if(F.col("side") == "b").cast("bigint").alias("n_b"),
    )


def audit_labels(expected: DataFrame, result: DataFrame) -> DataFrame:
    """One row comparing a labeling with the expected one: ``n_mismatched``
    (ids on both sides whose labels differ), ``n_missing`` (expected ids absent
    from the result), ``n_extra`` (result ids not expected), ``n_result`` and
    ``n_expected`` (distinct ids per side). One full outer join, one aggregate."""
    e = expected.select("id", F.col("label").alias("expected"), F.lit(True).alias("in_e"))
    r = result.select("id", F.col("label").alias("got"), F.lit(True).alias("in_r"))
    both = e.join(r, "id", "full")
    return both.agg(
        F.count_if(F.col("in_e") & F.col("in_r") & ~F.col("expected").eqNullSafe(F.col("got"))).cast("bigint").alias("n_mismatched"),
        F.count_if(F.col("in_e") & F.col("in_r").isNull()).cast("bigint").alias("n_missing"),
        F.count_if(F.col("in_r") & F.col("in_e").isNull()).cast("bigint").alias("n_extra"),
        F.count_if(F.col("in_r").isNotNull()).cast("bigint").alias("n_result"),
        F.count_if(F.col("in_e").isNotNull()).cast("bigint").alias("n_expected"),
    )


class ComponentMismatch(AssertionError):
    """A labeling disagrees with independently computed components."""


def check_audit(audit: DataFrame, strict: bool = True) -> dict:
    """Collect the one-row audit; with ``strict``, raise on any difference."""
    row = audit.first().asDict()
    if strict and (row["n_mismatched"] or row["n_missing"] or row.get("n_extra", 0)):
        raise ComponentMismatch(f"labels differ from independent components: {row}")
    return row
