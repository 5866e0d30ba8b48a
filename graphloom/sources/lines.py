"""Reading graphs from text: link files for ranking and numeric edge files for components.

Both formats arrive either as plain text files (``read_links``/``read_edges``)
or as rows of a line table ``(line_id, file, line_no, line)``. Parsing is done
with built-in string functions, so it runs inside the scan's code-generated
stage.

Link files: a line, with trailing whitespace removed, is split on whitespace
runs; tokens 1 and 2 are source and target, further tokens are ignored, and a
leading space yields an empty source. A line with fewer than two tokens cannot
be used.

Edge files: a line is split on single spaces with trailing empty tokens
dropped; tokens 1 and 2 must be optionally signed decimal 64-bit integers.
Tabs, doubled spaces, a leading space or a non-numeric token make the line
unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import edge_tokens, is_long_token, link_tokens
from graphloom.sources.sinks import write_table


def parse_link_column(line: Column) -> tuple[Column, Column, Column]:
    """(src, dst, valid) of a link-file line."""
    t = link_tokens(line)
    valid = F.size(t) >= 2
    return (
        F.when(valid, F.get(t, 0)),
        F.when(valid, F.get(t, 1)),
        valid,
    )


def parse_edge_column(line: Column) -> tuple[Column, Column, Column]:
    """(src, dst, valid) of an edge-file line."""
    t = edge_tokens(line)
    t1, t2 = F.get(t, 0), F.get(t, 1)
    valid = F.coalesce(is_long_token(t1) & is_long_token(t2), F.lit(False))
    return (
        F.when(valid, t1.try_cast("bigint")),
        F.when(valid, t2.try_cast("bigint")),
        valid,
    )


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Every line of a link-line table with its parsed source and target.

    Returns ``line_id, file, line_no, src, dst, valid``; unusable lines keep
    their row with null src/dst and ``valid = false`` (a quarantine flag).
    """
    src, dst, valid = parse_link_column(F.col("line"))
    return lines.select(
        "line_id", "file", "line_no", src.alias("src"), dst.alias("dst"), valid.alias("valid")
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Every line of an edge-line table with its two parsed 64-bit ids.

    Returns ``line_id, file, line_no, src, dst, valid``.
    """
    src, dst, valid = parse_edge_column(F.col("line"))
    return lines.select(
        "line_id", "file", "line_no", src.alias("src"), dst.alias("dst"), valid.alias("valid")
    )


def quarantine(lines: DataFrame, valid: Column, out: str) -> None:
    """Write the lines that are not ``valid``, as received, to ``out``."""
    write_table(lines.where(~valid).select("line_id", "file", "line_no", "line"), out)


def readable_lines(lines: DataFrame, valid: Column, out: str) -> DataFrame:
    """The lines of files that only hold ``valid`` lines. The names of the
    other files are written to ``out``."""
    write_table(lines.where(~valid).select("file").distinct(), out)
    return lines.join(lines.sparkSession.read.parquet(out), "file", "left_anti")


class UnusableLine(ValueError):
    """A strict job was given a line it cannot parse."""


def _require_all_valid(lines: DataFrame, line: str, valid: Column, what: str) -> None:
    """Fail when any of the given lines is unusable.

    A separate count over the chosen lines, so the check cannot be moved by
    the optimizer onto lines that a later join or filter leaves out, and the
    job fails before anything is computed or written.
    """
    bad = lines.where(~valid).select(F.col(line)).limit(1).collect()
    if bad:
        raise UnusableLine(f"{what}: {bad[0][0]!r}")


def strict_links(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parsed ``(src, dst)`` links; fails on any line with fewer than two tokens."""
    src, dst, valid = parse_link_column(F.col(line))
    _require_all_valid(lines, line, valid, "link line has fewer than two tokens")
    return lines.select(src.alias("src"), dst.alias("dst"))


def strict_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parsed ``(src, dst)`` 64-bit edges; fails on any unparsable line."""
    src, dst, valid = parse_edge_column(F.col(line))
    _require_all_valid(lines, line, valid, "unparsable edge line")
    return lines.select(src.alias("src"), dst.alias("dst"))


def good_edges(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed edges of the usable lines only; other lines are skipped."""
    src, dst, valid = parse_edge_column(F.col("line"))
    return lines.where(valid).select(*keep, src.alias("src"), dst.alias("dst"))


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Load a plain-text link list (one link per line) as ``(src, dst)`` strings.

    Fails on a line with fewer than two tokens, as the rank job does.
    """
    return strict_links(spark.read.text(path), "value")


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Load a plain-text numeric edge list as ``(src, dst)`` BIGINT pairs.

    ``path`` may be a file, a folder or a glob. Fails on any unparsable line.
    """
    return strict_edges(spark.read.text(path), "value")

