"""Jobs over crawler link observations (table ``crawl_links``).

Every job takes the session and the folder holding the tables. URLs are
compared as exact strings: case, trailing slashes, query strings and spaces
all matter. Rows with a null or empty target are unusable for ranking.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.functions.columns import report_line, url_host
from graphloom.operators import pagerank as P
from graphloom.operators.graph import edges_from_table
from graphloom.operators.pagerank_blocks import stable_pagerank
from graphloom.operators.sketches import approx_distinct, frequent_values, in_degrees, quantiles, top_k
from graphloom.sources.sinks import output_path, publish_table, read_published, write_table, write_text
from graphloom.sources.tables import crawl_edges, table
from graphloom.state import plan_key


RANKED_COLUMNS = ["link_id", "crawl_id", "src_url", "dst_url", "fetched_at"]


def links_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Plain directed edge list ``(src, dst)`` of the crawl, payload dropped,
    rows with a null end skipped, nothing deduplicated."""
    return edges_from_table(table(spark, root, "crawl_links"), "src_url", "dst_url")


def clean_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split crawl rows into (clean link table, quarantine).

    Exact repeated rows count once. Rows whose target is null or empty go to
    the quarantine ``(link_id, reason)``, one row per link_id. The clean table
    has one row per distinct (src_url, dst_url) with ``n_seen`` (distinct
    link_ids), ``first_crawl``, ``last_crawl`` and ``first_fetched``.
    """
    bad = F.col("dst_url").isNull() | (F.col("dst_url") == "")
    quarantine = (
        links.where(bad)
        .groupBy("link_id")
        .agg(
            F.min(F.when(F.col("dst_url").isNull(), "null_target").otherwise("empty_target")).alias(
                "reason"
            )
        )
    )
    clean = (
        links.where(~bad)
        .groupBy("src_url", "dst_url")
        .agg(
            F.countDistinct("link_id").alias("n_seen"),
            F.min("crawl_id").alias("first_crawl"),
            F.max("crawl_id").alias("last_crawl"),
            F.min("fetched_at").alias("first_fetched"),
        )
    )
    return clean, quarantine


def load_crawl_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and deduplicate raw crawl links; write the clean table and the quarantine."""
    links = table(spark, root, "crawl_links").select(*RANKED_COLUMNS)
    clean, quarantine = clean_links(links)
    out = out or output_path(spark, "crawl_links_clean", root)
    write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(publish_table(clean, f"{out}/links"))


def distinct_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed links ``(src, dst)`` with a usable target."""
    return P.distinct_edges(crawl_edges(spark, root))


def adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Each linking page's distinct out-neighbours, ascending."""
    return P.adjacency(crawl_edges(spark, root))


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages each crawled page links to."""
    return P.out_degrees(crawl_edges(spark, root))


def initial_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rank 1.0 for every page with an out-link."""
    return P.initial_ranks(crawl_edges(spark, root))


def rank_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Each page's initial rank split evenly over its distinct out-links."""
    edges = crawl_edges(spark, root)
    return P.rank_contributions(edges, P.initial_ranks(edges))


def rank_update(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """One damped round from the initial ranks."""
    return P.rank_update(rank_contributions(spark, root), damping)


def crawl_pagerank(
    spark: SparkSession, root: str, rounds: int = 10, damping: float = 0.85
) -> DataFrame:
    """Fixed-round PageRank of all crawled pages: ``(id, rank)``."""
    return P.pagerank(
        spark, crawl_edges(spark, root), rounds, damping, job="crawl-pagerank", compact_ids=True
    )


def pagerank_until_stable(
    spark: SparkSession, root: str, tolerance: float = 1e-8, max_rounds: int = 200
) -> DataFrame:
    """PageRank run until the ranked set and every rank stop moving:
    ``(id, rank, rounds)``."""
    result = stable_pagerank(
        spark, crawl_edges(spark, root), tolerance, max_iterations=max_rounds, job="crawl-pagerank-stable"
    )
    return result.state.select("id", "rank", F.lit(result.rounds).cast("int").alias("rounds"))


def rank_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The crawl PageRank as report lines '<id> has rank: <rank>.'; also written as text."""
    ranks = crawl_pagerank(spark, root)
    lines = ranks.select("id", report_line("id", "rank").alias("line"))
    write_text(lines, out or output_path(spark, "rank_report", root))
    return lines


def crawl_rank_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weekly job: quarantine unusable rows, rank with 10 rounds, publish the rank
    table (replaced only when complete) and the report lines."""
    out = out or output_path(spark, "crawl_rank", root)
    links = table(spark, root, "crawl_links").select(*RANKED_COLUMNS)
    clean, quarantine = clean_links(links)
    write_table(quarantine, f"{out}/quarantine")
    source = plan_key(links)
    published = read_published(spark, f"{out}/ranks", source)
    if published is None:
        edges = clean.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
        ranks = P.pagerank(spark, edges, 10, job="crawl-rank-publish", compact_ids=True)
        published = spark.read.parquet(publish_table(ranks, f"{out}/ranks", source))
    write_text(published.select(report_line("id", "rank").alias("line")), f"{out}/report")
    return published


def site_report(
    spark: SparkSession, root: str, ranks_out: str | None = None, out: str | None = None
) -> DataFrame:
    """Weekly report on every web host: known and fetched pages, other hosts
    that link to it, total rank and a page with the highest rank.

    Ranks are read from the current version of the table that
    :func:`crawl_rank_publish` keeps under ``ranks_out``; that job runs first
    where nothing is published for these links yet. URLs without a host are
    left out. The report is published as a table.
    """
    ranks_out = ranks_out or output_path(spark, "crawl_rank", root)
    raw = table(spark, root, "crawl_links")
    ranks = read_published(spark, f"{ranks_out}/ranks", plan_key(raw.select(*RANKED_COLUMNS)))
    if ranks is None:
        ranks = crawl_rank_publish(spark, root, ranks_out)
    links = raw.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
    ends = [F.struct(F.col(end).alias("id"), F.lit(fetched).alias("fetched")) for end, fetched in (("src", 1), ("dst", 0))]
    pages = links.select(F.inline(F.array(*ends))).groupBy("id").agg(F.max("fetched").alias("fetched"))
    per_host = (
        pages.join(ranks, "id", "left")
        .withColumn("host", url_host("id"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.sum("fetched").alias("n_fetched"),
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
            F.max_by("id", "rank").alias("top_page"),
        )
    )
    between = links.select(url_host("src").alias("from"), url_host("dst").alias("host")).where("from != host")
    linking = between.distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_linking_hosts"))
    report = per_host.join(linking, "host", "left").select(
        "host",
        "n_pages",
        "n_fetched",
        F.coalesce("n_linking_hosts", F.lit(0)).alias("n_linking_hosts"),
        "total_rank",
        "top_page",
    )
    return spark.read.parquet(publish_table(report, out or output_path(spark, "site_report", root)))


def top_pages(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages: ``(position, id, rank)``."""
    ranks = crawl_pagerank(spark, root)
    return top_k(ranks, k, [F.col("rank").desc(), F.col("id").asc()]).select("position", "id", "rank")


def host_pagerank(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """PageRank over the graph of links between (lower-cased) hosts: ``(host, rank)``."""
    edges = crawl_edges(spark, root).select(
        url_host("src").alias("src"), url_host("dst").alias("dst")
    )
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ranks = P.pagerank(spark, edges, rounds, job="host-pagerank")
    return ranks.select(F.col("id").alias("host"), "rank")


def pagerank_per_crawl(
    spark: SparkSession, root: str, rounds: int = 10, crawls: Iterable[int] | None = None
) -> DataFrame:
    """Ranks computed separately within each weekly crawl, all crawls in one
    job keyed by ``crawl_id``: ``(crawl_id, id, rank)``."""
    links = table(spark, root, "crawl_links")
    if crawls is not None:
        links = links.where(F.col("crawl_id").isin(list(crawls)))
    edges = links.where(F.col("dst_url").isNotNull() & (F.col("dst_url") != "")).select(
        "crawl_id", F.col("src_url").alias("src"), F.col("dst_url").alias("dst")
    )
    return P.pagerank(spark, edges, rounds, by=["crawl_id"], job="pagerank-per-crawl", compact_ids=True)


def rank_change_between_crawls(
    spark: SparkSession, root: str, crawl_a: int = 12, crawl_b: int = 13
) -> DataFrame:
    """Rank of each page in two crawls and the change: ``(id, rank_a, rank_b, delta)``."""
    ranks = pagerank_per_crawl(spark, root, crawls=[crawl_a, crawl_b])
    ra = ranks.where(F.col("crawl_id") == crawl_a).select("id", F.col("rank").alias("rank_a"))
    rb = ranks.where(F.col("crawl_id") == crawl_b).select("id", F.col("rank").alias("rank_b"))
    return ra.join(rb, "id", "full").select(
        "id", "rank_a", "rank_b", (F.col("rank_b") - F.col("rank_a")).alias("delta")
    )


def pagerank_round_trace(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Per round: pages ranked, total rank, and the share held by sinks."""
    result = P.pagerank_rounds(
        spark,
        crawl_edges(spark, root),
        rounds,
        job="crawl-pagerank-trace",
        compact_ids=True,
        keep_rounds="all",
    )
    rows = [
        (
            int(t["round"]),
            int(t["n_ranked"]),
            float(t["total_rank"]),
            float(t["sink_rank"]) / float(t["total_rank"]) if t["total_rank"] else 0.0,
        )
        for t in result.trace
    ]
    return spark.createDataFrame(
        rows, "round int, n_ranked bigint, total_rank double, sink_share double"
    )


def in_degree_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Pages linked from the most distinct pages: ``(position, id, in_degree)``."""
    deg = in_degrees(crawl_edges(spark, root))
    return top_k(deg, k, [F.col("in_degree").desc(), F.col("id").asc()]).select(
        "position", "id", "in_degree"
    )


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Unordered pairs of different pages linking both ways: ``(a, b)``, a < b.

    One aggregation per unordered pair counts the directions seen, so no
    self-join of the link table is needed.
    """
    e = crawl_edges(spark, root).where(F.col("src") != F.col("dst"))
    per_pair = e.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.countDistinct(F.col("src") < F.col("dst")).alias("directions")
    )
    return per_pair.where(F.col("directions") == 2).select("a", "b")


def sink_pages(spark: SparkSession, root: str) -> DataFrame:
    """Linked pages that never appear as a source: ``(id, in_sources)``."""
    # distinct first: combined map-side, so a page seen in many rows is shuffled once per task
    sources = table(spark, root, "crawl_links").select(F.col("src_url").alias("id")).distinct()
    deg = in_degrees(crawl_edges(spark, root))
    return deg.join(sources, "id", "left_anti").select("id", F.col("in_degree").alias("in_sources"))


def approx_distinct_pages(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs (sources and usable targets)."""
    links = table(spark, root, "crawl_links").select("src_url", "dst_url")
    urls = links.select(F.explode(F.array("src_url", "dst_url")).alias("url")).where(
        F.col("url").isNotNull() & (F.col("url") != "")
    )
    return approx_distinct(urls, "url", rsd).select(F.col("estimate").alias("n_pages_est"))


def approx_top_linked(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Heavily linked targets, estimated in one pass: every URL that holds at
    least ``support`` of all distinct links, with its number of links.

    The threshold sits at 95% of ``support``, half-way to the tenth below it
    that an estimate may wrongly reach.
    """
    usable = table(spark, root, "crawl_links").where(F.col("dst_url").isNotNull() & (F.col("dst_url") != ""))
    links = usable.select("link_id", F.col("dst_url").alias("id")).distinct()
    found = frequent_values(links, "id", 0.95 * support)
    return found.select("id", F.col("n").alias("est_links"))


def approx_degree_quantiles(
    spark: SparkSession, root: str, probs: Sequence[float] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Quantiles of the pages' out-degree with rank error below 0.001: ``(q, out_degree)``."""
    deg = P.out_degrees(crawl_edges(spark, root))
    return quantiles(deg, "out_degree", probs).select("q", F.col("value").alias("out_degree"))


def crawl_link_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly crawl: distinct usable links, and how many are new or gone
    against the previous crawl: ``(crawl_id, n_links, n_new, n_gone)``.

    The previous crawl is the nearest smaller crawl id with usable links, so
    gaps in the numbering are skipped; the first crawl has no previous one
    and counts every link as new. One full outer join of each crawl's
    distinct links with the previous crawl's (moved to the next crawl's id
    through a one-row-per-crawl table), keyed by the whole link, so the work
    is spread over links rather than over crawls.
    """
    links = table(spark, root, "crawl_links").where(
        F.col("dst_url").isNotNull() & (F.col("dst_url") != "")
    )
    pairs = links.select("crawl_id", "src_url", "dst_url").distinct()
    crawls = pairs.select("crawl_id").distinct()
    # one row per crawl: the window's single partition holds only the crawl ids
    following = crawls.select(
        "crawl_id", F.lead("crawl_id").over(Window.orderBy("crawl_id")).alias("next_crawl")
    ).where(F.col("next_crawl").isNotNull())
    cur = pairs.withColumn("in_cur", F.lit(True))
    prev = pairs.join(following, "crawl_id").select(
        F.col("next_crawl").alias("crawl_id"), "src_url", "dst_url", F.lit(True).alias("in_prev")
    )
    both = cur.join(prev, ["crawl_id", "src_url", "dst_url"], "full")
    return both.groupBy("crawl_id").agg(
        F.count_if(F.col("in_cur").isNotNull()).alias("n_links"),
        F.count_if(F.col("in_cur").isNotNull() & F.col("in_prev").isNull()).alias("n_new"),
        F.count_if(F.col("in_cur").isNull() & F.col("in_prev").isNotNull()).alias("n_gone"),
    )
