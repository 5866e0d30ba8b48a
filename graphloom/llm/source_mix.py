"""Mixing sources to target weights with weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of its source's words up to and with it,
divided by the source's target. Sorting all documents by finish time
interleaves the sources in proportion to their targets, and the mix is the
front of that order, up to the total budget. A source whose target exceeds
its size goes round again, up to ``repeats`` times.

Both running totals, per source and over all, come from a range-partitioned
sort (see :func:`graphloom.llm.common.running_total`), so a source that holds
most rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.common import fresh, numbered, running_total
from graphloom.state import materialize

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``(source, source_size, target)`` from the ``size`` of each document.

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``share`` times all words. No target exceeds ``repeats`` times its
    source's size; what is cut off is shared out again by weight. With sources
    ordered by size per weight, the first ones are full and all others get the
    same number of words per weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * share - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weights_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    weighed = per_source.withColumn("weight", weight).withColumn("room", repeats * F.col("source_size") / F.col("weight"))
    levels = weighed.withColumn("level", left / weights_left)
    level = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every)
    capped = F.least(repeats * F.col("source_size"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", capped.cast("double").alias("target"))


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` for every row of ``docs``:
    how often the mix takes the document.

    A document's size is its number of words, 0 for null or empty text; such a
    document costs nothing and is taken with the words around it. The shuffle
    is a hash of the id, so reruns agree. Rows with equal ids are told apart
    and counted each.
    """
    return _mix(docs, F.monotonically_increasing_id(), doc_id, text, source, weights, share, repeats).drop("row")


def _mix(
    docs: DataFrame,
    row: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """:func:`mix` with the column ``row``, which tells all rows apart."""
    spark = docs.sparkSession
    sizes = materialize(
        spark,
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            row.alias("row"),
        ),
        "source-mix",
        "sizes",
    )
    aims = materialize(spark, targets(sizes, weights, share, repeats), "source-mix", "targets")
    in_order = Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    aims = aims.withColumn("before", F.coalesce(F.sum("source_size").over(in_order), F.lit(0)))
    queued = running_total(
        sizes.withColumn("shuffle", F.xxhash64("doc_id")), ["source", "shuffle", "row"], "size", "through", "source-mix"
    )
    known = queued.join(aims.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # one row per time round, with the finish time of that copy
    rounds = known.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    words = F.col("through") - F.col("before") + F.col("turn") * F.col("source_size")
    finish = F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.col("turn").cast("double"))
    timed = rounds.select("row", "turn", "size", finish.alias("finish"))
    budget = aims.agg(F.sum("target")).first()[0] or 0.0
    ordered = running_total(timed, ["finish", "row", "turn"], "size", "total", "source-mix")
    taken = ordered.where(F.col("total") - F.col("size") / 2 <= budget).groupBy("row").agg(F.count("*").alias("copies"))
    return known.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies")
    )


def apply_mix(docs: DataFrame, doc_id: str = "doc_id", **how) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    row, copies = fresh(docs, "mix_row"), fresh(docs, "copies")
    rows = numbered(docs, row, "source-mix")  # ids may be null or repeated
    taken = _mix(rows, F.col(row), doc_id, **how).where(F.col("copies") > 0)
    joined = rows.join(taken.select(F.col("row").alias(row), F.col("copies").cast("int").alias(copies)), row)
    return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(row, copies)
