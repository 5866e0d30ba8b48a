"""Line-level deduplication with overlapping three-line windows.

Lines are compared without the white space around them, and blank lines do
not count. Every three consecutive lines of a document form a window; a
document of one or two lines is a single window. The first occurrence of a
window, by document id and then position, stays; the lines of all later ones
are removed, overlapping windows merged.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.skew import hot_keys, salt_count, salt_edges, salt_senders
from graphloom.state import materialize

WINDOW = 3


def _lines(text: str | None) -> list[tuple[int, str]]:
    """Position and stripped text of the lines that are not blank."""
    return [(k, s) for k, line in enumerate((text or "").split("\n")) if (s := line.strip())]


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, row, starts)``: per document its windows, numbered from 0, that
    occur earlier. ``docs`` has ``doc_id``, ``row`` (a hash of id and text) and ``text``."""

    @F.pandas_udf("array<binary>")
    def hashes(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            lines = [s for _, s in _lines(text)]
            starts = range(max(len(lines) - window, 0) + 1 if lines else 0)
            out.append([xxhash.xxh3_128_digest("\n".join(lines[k : k + window])) for k in starts])
        return pd.Series(out, dtype=object)

    spark = docs.sparkSession
    windows = materialize(
        spark, docs.select("row", "doc_id", F.posexplode(hashes("text")).alias("start", "hash")), "line-windows", "windows"
    )
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "start")
    firsts = windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where(F.col("n") > 1)
    firsts = materialize(spark, firsts, "line-windows", "firsts")
    # a window that many documents share is spread over all tasks
    salts = salt_count(spark)
    hot = hot_keys(firsts.select("hash", "n"), [], "hash", salts)
    every = salt_edges(windows, hot, [], "hash", "row", salts)
    known = salt_senders(firsts.select("hash", "first"), hot, [], "hash", salts)
    later = every.join(known, ["hash", "salt"]).where(
        F.struct("doc_id", "row", "start") != F.struct("first.doc_id", "first.row", "first.start")
    )
    return later.groupBy("doc_id", "row").agg(F.collect_set("start").alias("starts"))


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)``: every row's text without lines
    that an earlier window holds. ``n_lines`` counts lines that are not blank.

    Null texts stay null. A document of fewer than ``window`` lines is emptied
    when an earlier one has exactly the same lines. Rows equal in id and text
    count as one document and stay equal; other rows with equal ids are taken in
    an arbitrary but fixed order, null ids last.
    """

    @F.pandas_udf("text string, n_lines long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(texts, starts, strict=True):
            lines = _lines(t)
            gone = {k for s in (found if found is not None else ()) for k, _ in lines[s : s + window]}
            kept = "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone) if gone else t
            rows.append((kept, len(lines), len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed"])

    own = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row")
    )
    found = repeated_windows(own, window).withColumnsRenamed({"doc_id": "of", "row": "of_row"})
    same = (F.col("row") == F.col("of_row")) & F.col("doc_id").eqNullSafe(F.col("of"))
    return own.join(found, same, "left").select("doc_id", cut("text", "starts").alias("cut")).select("doc_id", "cut.*")
