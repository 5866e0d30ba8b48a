"""Scalar column expressions.

Everything here is a composition of Spark built-ins, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace class a link file is split on: space, tab, CR, LF, FF, VT.
WHITESPACE = "[ \\t\\r\\n\\f\\u000B]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def link_tokens(line: str | Column) -> Column:
    """Tokens of a link-file line: trailing whitespace removed, then split on
    whitespace runs. Leading whitespace gives an empty first token."""
    trimmed = F.regexp_replace(_col(line), f"{WHITESPACE}+$", "")
    return F.split(trimmed, f"{WHITESPACE}+")


def edge_tokens(line: str | Column) -> Column:
    """Tokens of an edge-file line: split on single spaces, trailing empty
    tokens dropped (so a trailing space is harmless but two inner spaces give
    an empty token)."""
    trimmed = F.regexp_replace(_col(line), " +$", "")
    return F.split(trimmed, " ")


def is_long_token(token: Column) -> Column:
    """True when the token is an optionally signed decimal 64-bit integer."""
    return token.rlike(r"^[+-]?[0-9]+\z") & token.try_cast("bigint").isNotNull()


def url_host(url: str | Column) -> Column:
    """Lower-cased host of a URL: the text after the first '://' up to the next
    '/', '?', '#' or the end. Null when there is no '://' or the host is empty."""
    u = _col(url)
    pos = F.locate("://", u)
    rest = F.substring(u, pos + 3, 1 << 30)
    host = F.lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return F.when((pos > 0) & (host != ""), host)


def rank_text(rank: str | Column) -> Column:
    """A double as the shortest decimal that reads back as the same value,
    with at least one digit after the point and no exponent."""
    r = _col(rank)
    plain = r.cast("string")
    # Values at or above 1e7 (or below 1e-3) print with an exponent; expand them.
    expanded = F.regexp_replace(
        F.regexp_replace(r.cast("decimal(38,18)").cast("string"), "0+$", ""), "\\.$", ".0"
    )
    return F.when(plain.contains("E"), expanded).otherwise(plain)


def report_line(id_col: str | Column, rank: str | Column) -> Column:
    """The rank report line '<id> has rank: <rank>.'."""
    return F.concat(_col(id_col).cast("string"), F.lit(" has rank: "), rank_text(rank), F.lit("."))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
