"""Jobs over plain-text link files (table ``link_lines``): parsing, audit, ranking."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import link_tokens, report_line
from graphloom.operators import pagerank as P
from graphloom.sources import lines as L
from graphloom.sources.sinks import output_path, publish_table, write_text
from graphloom.sources.tables import table


def _lines(spark: SparkSession, root: str, files: Iterable[str] | None = None) -> DataFrame:
    """The line table, limited to the files of the given names."""
    df = table(spark, root, "link_lines")
    return df if files is None else df.where(F.col("file").isin(list(files)))


def parse_link_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every line with its parsed source and target; lines with fewer than two
    tokens are flagged invalid and written to a quarantine."""
    lines = _lines(spark, root)
    *_, valid = L.parse_link_column(F.col("line"))
    L.quarantine(lines, valid, out or output_path(spark, "link_line_quarantine", root))
    return L.parse_link_lines(lines)


def link_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, short lines, leading-space lines, extra-token lines,
    distinct links, and whether the rank job can read it."""
    lines = _lines(spark, root).select("file", "line")
    t = link_tokens("line")
    parsed = lines.select(
        "file",
        F.size(t).alias("n_tokens"),
        F.col("line").rlike("^[ \\t\\r\\n\\f\\u000B]").alias("leading"),
        F.get(t, 0).alias("src"),
        F.get(t, 1).alias("dst"),
    )
    counts = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("n_tokens") < 2).alias("n_short"),
        F.count_if("leading").alias("n_leading"),
        F.count_if(F.col("n_tokens") > 2).alias("n_extra"),
    )
    links = (
        parsed.where(F.col("n_tokens") >= 2)
        .select("file", "src", "dst")
        .distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("n_links"))
    )
    return counts.join(links, "file", "left").select(
        "file",
        "n_lines",
        "n_short",
        "n_leading",
        "n_extra",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("n_short") == 0).alias("readable"),
    )


def pagerank_link_file(
    spark: SparkSession,
    root: str,
    files: Iterable[str] | None = None,
    rounds: int = 10,
    out: str | None = None,
) -> DataFrame:
    """Rank the pages of the chosen link files and write the text report.

    A chosen file with a line of fewer than two tokens fails the job before
    anything is written. By default all readable files are ranked, and the
    names of the others are written beside the ranks.
    """
    chosen = None if files is None else sorted(files)
    out = out or output_path(spark, "link_file_ranks", f"{root}|{chosen}|{rounds}")
    lines = _lines(spark, root, chosen)
    if chosen is None:
        *_, valid = L.parse_link_column(F.col("line"))
        lines = L.readable_lines(lines, valid, f"{out}/skipped_files")
    links = L.strict_links(lines)
    ranks = P.pagerank(spark, links, rounds, job="link-file-pagerank", compact_ids=True)
    published = spark.read.parquet(publish_table(ranks, f"{out}/ranks"))
    write_text(published.select(report_line("id", "rank").alias("line")), f"{out}/report")
    return published
