"""PageRank over a directed link list, with the project's exact round rule.

Over the distinct links, every page with an out-link starts at rank 1.0.
Each round, page ``v`` gets ``(1 - d) + d * sum(R(u) / outdeg(u))`` over the
links ``u -> v`` whose ``u`` held a rank in the previous round. A page that
receives nothing has no row in that round, so sources vanish after round 0;
rank sent to pages without out-links is lost and nothing is normalised.

Plan shape per round: the rank table (vertex sized) carries each page's
out-degree, so a round is one join of the prepared distinct links with the
senders, one partially aggregated ``sum`` per target (a hot target is combined
map-side before the shuffle), and one join back to the degree table. The
distinct links are prepared once and cached hash-partitioned by source, the
degrees cached hash-partitioned by page, so a round shuffles only the
vertex-sized senders and sums. A source holding more links than an average
partition is spread over all partitions by salting (see
:mod:`graphloom.operators.skew`). Rounds are written to the shared
checkpoint folder, which cuts the lineage and lets a stopped job resume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.skew import hot_keys, salt_count, salt_edges, salt_senders
from graphloom.state import RoundResult, fingerprint, plan_key, run_rounds

Keys = Sequence[str]


def distinct_edges(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Repeated directed links removed."""
    return edges.select(*by, "src", "dst").distinct()


def adjacency(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Each source's distinct out-neighbours as an ascending array; sinks get no row."""
    return edges.groupBy(*by, "src").agg(F.sort_array(F.collect_set("dst")).alias("neighbors"))


def out_degrees(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Number of distinct out-neighbours per source: ``(id, out_degree)``."""
    return (
        distinct_edges(edges, by)
        .groupBy(*by, F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("out_degree"))
    )


def initial_ranks(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Rank 1.0 for every page with at least one out-link."""
    return edges.select(*by, F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))


def rank_contributions(edges: DataFrame, ranks: DataFrame, by: Keys = ()) -> DataFrame:
    """Each ranked source's rank split evenly over its distinct out-links:
    ``(src, dst, contrib)``."""
    links = distinct_edges(edges, by)
    deg = links.groupBy(*by, "src").agg(F.count(F.lit(1)).alias("n"))
    n_salts = salt_count(edges.sparkSession)
    hot = hot_keys(deg, by, "src", n_salts)
    shares = deg.join(ranks.select(*by, F.col("id").alias("src"), "rank"), [*by, "src"]).select(
        *by, "src", (F.col("rank") / F.col("n")).alias("contrib")
    )
    return (
        salt_edges(links, hot, by, "src", "dst", n_salts)
        .join(salt_senders(shares, hot, by, "src", n_salts), [*by, "src", "salt"])
        .select(*by, "src", "dst", "contrib")
    )


def rank_update(contribs: DataFrame, damping: float = 0.85, by: Keys = ()) -> DataFrame:
    """Sum the contributions per target and damp the sum: ``(id, rank)``."""
    return contribs.groupBy(*by, F.col("dst").alias("id")).agg(
        (F.lit(1.0 - damping) + F.lit(damping) * F.sum("contrib")).alias("rank")
    )


def pagerank_rounds(
    spark: SparkSession,
    edges: DataFrame,
    iterations: int | None = 10,
    damping: float = 0.85,
    by: Keys = (),
    tolerance: float | None = None,
    max_iterations: int = 200,
    job: str = "pagerank",
    compact_ids: bool = False,
    keep_rounds: str = "last",
) -> RoundResult:
    """Run the rounds and return the final ranks plus per-round statistics.

    With ``iterations`` set, runs exactly that many rounds. With ``tolerance``
    instead, stops after the first round whose ranked set equals the previous
    round's and where every page moved by at most ``tolerance * rank``, or
    after ``max_iterations``.

    With ``compact_ids``, string ids (URLs) are replaced by their 128-bit hash
    for the rounds; each round then shuffles 16-byte keys instead of URLs, and
    the final ranks are joined back to the ids once. Among a trillion ids, two
    share a hash with a probability below one in 10^14.

    The final state has columns ``by..., id, rank, deg`` (deg null for pages
    without out-links). Trace rows hold ``n_ranked``, ``total_rank`` and
    ``sink_rank`` (rank held by pages without out-links) for every round.
    """
    by = list(by)
    track = tolerance is not None
    src_edges = edges.select(*by, "src", "dst")
    ids = None
    if compact_ids:
        ids = (
            src_edges.select(*by, F.explode(F.array("src", "dst")).alias("id"))
            .distinct()
            .select(*by, "id", _short_key("id").alias("key"))
        )
        src_edges = src_edges.select(*by, _short_key("src").alias("src"), _short_key("dst").alias("dst"))
    key = fingerprint(plan_key(src_edges), iterations, damping, by, tolerance, max_iterations)
    one_minus, d = F.lit(1.0 - damping), F.lit(damping)
    cached: dict[str, DataFrame] = {}

    n_salts = salt_count(spark)
    hot: dict[str, DataFrame | None] = {}

    def links(prep: dict) -> DataFrame:
        if "links" not in cached:
            # out-degrees count each source's distinct links: no second pass over the links
            per_source = prep["degrees"].select(*by, F.col("id").alias("src"), F.col("deg").alias("n"))
            hot["src"] = hot_keys(per_source, by, "src", n_salts)
            salted = salt_edges(prep["links"], hot["src"], by, "src", "dst", n_salts)
            cached["links"] = salted.repartition(n_salts, *by, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
        return cached["links"]

    def degrees(prep: dict) -> DataFrame:
        # partitioned like the per-target sums, so joining them needs no shuffle of this side
        if "degrees" not in cached:
            cached["degrees"] = (
                prep["degrees"].repartition(n_salts, *by, "id").persist(StorageLevel.MEMORY_AND_DISK)
            )
        return cached["degrees"]

    def initial(prep: dict) -> DataFrame:
        start = prep["degrees"].select(*by, "id", F.lit(1.0).alias("rank"), "deg")
        return start.withColumn("prev", F.lit(None).cast("double")) if track else start

    def step(state: DataFrame, k: int, prep: dict) -> DataFrame:
        prepared_links = links(prep)
        senders = state.where(F.col("deg").isNotNull()).select(
            *by, F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("share")
        )
        senders = salt_senders(senders, hot["src"], by, "src", n_salts)
        sums = (
            prepared_links
            .join(senders, [*by, "src", "salt"])
            .groupBy(*by, F.col("dst").alias("id"))
            .agg(F.sum("share").alias("s"))
        )
        ranked = sums.select(*by, "id", (one_minus + d * F.col("s")).alias("rank")).join(
            degrees(prep), [*by, "id"], "left"
        )
        if track:
            prev = state.select(*by, "id", F.col("rank").alias("prev"))
            ranked = ranked.join(prev, [*by, "id"], "left")
        return ranked

    def metrics(k: int) -> dict:
        m = {
            "n_ranked": F.count(F.lit(1)),
            "total_rank": F.coalesce(F.sum("rank"), F.lit(0.0)),
            "sink_rank": F.coalesce(F.sum(F.when(F.col("deg").isNull(), F.col("rank"))), F.lit(0.0)),
        }
        if track:
            m["n_new"] = F.count_if(F.col("prev").isNull())
            m["n_moved"] = F.count_if(
                F.abs(F.col("rank") - F.col("prev")) > F.lit(tolerance) * F.col("rank")
            )
        return m

    def stop(trace: list[dict], k: int) -> bool:
        if not track:
            return k >= iterations
        if k == 0:
            return False
        cur, prev = trace[-1], trace[-2]
        return cur["n_new"] == 0 and cur["n_ranked"] == prev["n_ranked"] and cur["n_moved"] == 0

    def prepare_links() -> DataFrame:
        return distinct_edges(src_edges, by)

    def prepare_degrees() -> DataFrame:
        return out_degrees(src_edges, by).withColumnRenamed("out_degree", "deg")

    try:
        result = run_rounds(
            spark,
            job,
            key,
            initial,
            step,
            metrics,
            stop,
            max_rounds=iterations if not track else max_iterations,
            prepare={"links": prepare_links, "degrees": prepare_degrees},
            fail_at_limit=False,
            keep_rounds=keep_rounds,
        )
    finally:
        for df in cached.values():
            df.unpersist()
    if ids is not None:
        keyed = result.state.withColumnRenamed("id", "key")
        result.state = keyed.join(ids, [*by, "key"]).drop("key")
    return result


def _short_key(name: str) -> Column:
    """The 16 bytes of a string's MD5 hash."""
    return F.unhex(F.md5(F.col(name)))


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    by: Keys = (),
    job: str = "pagerank",
    compact_ids: bool = False,
) -> DataFrame:
    """Ranks after a fixed number of rounds: ``(by..., id, rank)``."""
    result = pagerank_rounds(spark, edges, iterations, damping, by, job=job, compact_ids=compact_ids)
    return result.state.select(*by, "id", "rank")
