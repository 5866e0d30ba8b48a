"""Seeded random graphs generated by Spark jobs: R-MAT and uniform.

R-MAT (Chakrabarti, Zhan and Faloutsos, 2004) places each edge by descending
the adjacency matrix one bit level at a time, choosing a quadrant with
probabilities a=0.45, b=0.15, c=0.15, d=0.25. With ``N`` the requested vertex
count rounded up to a power of two, ids are drawn from ``[N/2, N)`` (the top
bit is fixed), self-loops are allowed, and exactly ``m`` distinct directed
pairs are kept: the pairs whose first draw comes earliest.

Every draw is a pure function of the seed, the draw's index and the bit level
(R-MAT: the first 32 bits of the MD5 of ``<seed>:<draw>:<level>``, level 0
being the highest bit, modulo 100), so a run is reproducible anywhere and any
task can compute any draw. Draws are split into chunks that are spread over the
cluster; one chunk never holds more than ``CHUNK`` draws. Many runs are
generated by one job, keyed by ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.state import materialize

# R-MAT quadrant probabilities a, b, c, d in percent (top-left, top-right, bottom-left, bottom-right).
RMAT_PERCENT = (45, 15, 15, 25)

CHUNK = 1 << 16  # draws per generator row
BUCKET = 1 << 20  # draws per bucket when trimming to exactly m pairs


def _levels(n: Column) -> Column:
    """Bit levels below the fixed top bit: log2(N) - 1, N a power of two."""
    return (F.log2(n).cast("int") - 1).cast("int")


def with_rmat_pairs(draws: DataFrame, max_levels: int) -> DataFrame:
    """Add ``src`` and ``dst`` of each R-MAT draw (columns ``seed``, ``draw``, ``N``).

    Two projections: first one 32-bit hash per bit level, then the bit sums,
    so every hash is computed once and both steps stay code-generated. Levels
    beyond a graph's own count (``max_levels`` is the largest among the
    graphs drawn together) add nothing.
    """
    a, b, c, _ = RMAT_PERCENT
    hashed = draws.select(
        "*",
        _levels(F.col("N")).alias("_levels"),
        *[
            (F.conv(F.substring(F.md5(F.concat_ws(":", "seed", "draw", F.lit(lv))), 1, 8), 16, 10).cast("bigint") % 100)
            .alias(f"_u{lv}")
            for lv in range(max_levels)
        ],
    )
    zero = F.lit(0).cast("bigint")
    src, dst = zero, zero
    for lv in range(max_levels):
        u = F.col(f"_u{lv}")
        used = F.lit(lv) < F.col("_levels")
        weight = F.expr(f"shiftleft(1L, _levels - {lv + 1})")
        src = src + F.when(used & (((u >= a) & (u < a + b)) | (u >= a + b + c)), weight).otherwise(zero)
        dst = dst + F.when(used & (u >= a + b), weight).otherwise(zero)
    half = F.expr("shiftleft(1L, _levels)")
    kept = [c for c in draws.columns]
    return hashed.select(*kept, (src + half).alias("src"), (dst + half).alias("dst"))


def with_uniform_pairs(draws: DataFrame, max_levels: int) -> DataFrame:
    """Add ``src`` and ``dst`` drawn uniformly from ``[N/2, N)``."""
    half = (F.col("N") / 2).cast("bigint")

    def pick(salt: str) -> Column:
        return F.pmod(F.xxhash64("seed", "draw", F.lit(salt)), half) + half

    return draws.select("*", pick("src").alias("src"), pick("dst").alias("dst"))


def _draws(runs: DataFrame, start: str, stop: str, n_chunks: int) -> DataFrame:
    """Rows ``(run_id, ..., draw)`` for draws ``[start, stop)`` of every run, in
    chunks of at most CHUNK draws per generator row; the ``n_chunks`` chunk
    rows are spread evenly over as many tasks before they are expanded."""
    chunks = runs.select(
        "*",
        F.explode(
            F.sequence(
                (F.col(start) / CHUNK).cast("bigint"),
                ((F.col(stop) - 1) / CHUNK).cast("bigint"),
            )
        ).alias("chunk"),
    ).where(F.col(stop) > F.col(start))
    spread = chunks.repartition(max(1, n_chunks))
    lo = F.greatest(F.col("chunk") * CHUNK, F.col(start))
    hi = F.least((F.col("chunk") + 1) * CHUNK, F.col(stop)) - 1
    return spread.select("*", F.explode(F.sequence(lo, hi)).alias("draw")).drop("chunk")


def power_of_two(n: Column) -> Column:
    """``n`` rounded up to a power of two (at least 2)."""
    # the binary digits of n - 1 tell the power exactly, which a logarithm would not
    digits = F.length(F.bin(F.greatest(n, F.lit(2)) - 1))
    return F.pow(F.lit(2.0), digits).cast("bigint")


def generate_edges(runs: DataFrame, model: str = "rmat") -> DataFrame:
    """Exactly ``m`` distinct directed pairs per run.

    ``runs`` has ``run_id``, ``n`` (requested vertices), ``m`` (edges) and
    ``seed``. Returns ``(run_id, src, dst)``. Draws are added in rounds until
    every run has ``m`` distinct pairs; each round returns one count per run
    to the driver. The pairs kept are those with the earliest first draw,
    selected per bucket of draws so no task ranks more than BUCKET pairs.
    """
    with_pairs = with_rmat_pairs if model == "rmat" else with_uniform_pairs
    spark = runs.sparkSession
    rows = runs.select(
        "run_id", power_of_two(F.col("n")).alias("N"), F.col("m").cast("bigint").alias("m"), "seed"
    ).collect()  # one row per run
    for r in rows:
        if r["m"] > (r["N"] // 2) ** 2:
            raise ValueError(f"run {r['run_id']}: more edges than distinct pairs")
    spec = spark.createDataFrame(rows, "run_id int, N bigint, m bigint, seed bigint")
    plan = {r["run_id"]: (0, r["m"] + r["m"] // 10 + 1000) for r in rows}
    max_levels = max((r["N"].bit_length() - 2 for r in rows), default=0)
    firsts: DataFrame | None = None
    while True:
        ranges = spark.createDataFrame([(k, lo, hi) for k, (lo, hi) in plan.items()], "run_id int, lo bigint, hi bigint")
        n_chunks = sum((hi - 1) // CHUNK - lo // CHUNK + 1 for lo, hi in plan.values())
        draws = _draws(spec.join(F.broadcast(ranges), "run_id"), "lo", "hi", n_chunks)
        drawn = with_pairs(draws.select("run_id", "seed", "N", "draw"), max_levels).select(
            "run_id", "src", "dst", F.col("draw").alias("first")
        )
        known = drawn if firsts is None else firsts.unionByName(drawn)
        per_pair = known.groupBy("run_id", "src", "dst").agg(F.min("first").alias("first"))
        firsts = materialize(spark, per_pair, "generated-edges", "first-draws")
        have = {r["run_id"]: r["n"] for r in firsts.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        short = {r["run_id"]: r["m"] - have.get(r["run_id"], 0) for r in rows if have.get(r["run_id"], 0) < r["m"]}
        if not short:
            return _first_m(firsts, spec)
        # twice as many draws each time, as the last pairs of a dense graph are rare
        plan = {k: (plan[k][1], 2 * plan[k][1] + missing) for k, missing in short.items()}


def _first_m(firsts: DataFrame, spec: DataFrame) -> DataFrame:
    """Keep per run the ``m`` pairs with the earliest first draw."""
    bucketed = firsts.withColumn("bucket", (F.col("first") / BUCKET).cast("bigint"))
    hist = bucketed.groupBy("run_id", "bucket").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.select("run_id", "bucket", "c", F.coalesce(F.sum("c").over(w), F.lit(0)).alias("before"))
    cut = cum.join(spec.select("run_id", "m"), "run_id").where(F.col("before") < F.col("m")).select(
        "run_id", "bucket", (F.col("m") - F.col("before")).alias("room"), "c"
    )
    kept = bucketed.join(cut, ["run_id", "bucket"])
    rank = F.row_number().over(Window.partitionBy("run_id", "bucket").orderBy("first"))
    partial = kept.where(F.col("room") < F.col("c")).withColumn("r", rank).where(F.col("r") <= F.col("room"))
    whole = kept.where(F.col("room") >= F.col("c"))
    return whole.select("run_id", "src", "dst").unionByName(partial.select("run_id", "src", "dst"))


def rmat_edges(spark, n: int, m: int, seed: int) -> DataFrame:
    """One R-MAT graph: exactly ``m`` distinct pairs ``(src, dst)``."""
    runs = spark.createDataFrame([(0, n, m, seed)], "run_id int, n bigint, m bigint, seed bigint")
    return generate_edges(runs).select("src", "dst")
