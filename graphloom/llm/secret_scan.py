"""Secrets in texts: patterns, and a battery of randomness tests.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Other secrets have no pattern, but they look random. Every run of 20
or more characters that could be an encoded value gets an encoding by the
characters it has, and three tests of whether it could have been drawn evenly
from that alphabet: chi-squared on the character counts, the number of runs
above and below the middle of the alphabet, and the correlation of neighbours.

Words, paths and identifiers fail the tests. Which failures count is decided
over the whole corpus: within each class of lengths, a bound on the false
discovery rate (Benjamini and Hochberg) picks the p-values that reject
randomness. What is not rejected is reported as a secret.

Everything is expressed in Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.state import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA([A-Z0-9]+)"
HEX = r"([0-9a-f]{24,})"
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
#: Lengths from which a new class of candidates begins.
LENGTHS = (20, 32, 48, 96)
#: Steps in which p-values are counted: twenty to a factor of ten.
STEPS = 20


def _matches(text: Column, pattern: str, keep: Callable[[Column, Column], Column]) -> Column:
    """Leftmost matches as an array of ``start, end, value``, where ``value``
    is the pattern's group. ``keep`` gets the match and its value.

    The text is cut into pairs of what lies before a match and the match, and
    the lengths add up to positions. Only texts with a match are cut.
    """
    pair = F.lit(rf"(?s)(.*?)({pattern}|\z)")
    gaps, whole, value = (F.regexp_extract_all(text, pair, F.lit(k)) for k in (1, 2, 3))
    span = "array<struct<start:int,end:int,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("found"))

    def add(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["gap"])
        end = begin + F.length(part["whole"])
        match = F.array(F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value")))
        some = (F.length(part["whole"]) > 0) & keep(part["whole"], part["value"])
        return F.struct(end.alias("at"), F.when(some, F.concat(seen["found"], match)).otherwise(seen["found"]).alias("found"))

    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    found = F.aggregate(parts, start, add, lambda seen: seen["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(span))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds ``z`` (the rational
    approximation of Abramowitz and Stegun 26.2.17, to 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    terms = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    series = reduce(lambda total, c: (total + c) * t, reversed(terms), F.lit(0.0))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z < 0, 1 - tail).otherwise(tail)


def _alphabet(value: Column) -> Column:
    """The characters of the encoding a value seems to have, in order; null for
    values without both a letter and a digit. That misses about 3% of random
    base64 values of 20 characters, but the tests alone would take many long
    names in program code for random."""
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    upper = lower.upper()
    return (
        F.when(~value.rlike("[0-9]") | ~value.rlike("[A-Za-z]"), F.lit(None).cast("string"))
        .when(value.rlike("^[0-9a-f]+$"), digits + "abcdef")
        .when(value.rlike("^[0-9A-F]+$"), digits + "ABCDEF")
        .when(value.rlike("^[A-Z2-7]+$"), "234567" + upper)
        .when(value.rlike("^[A-Z0-9]+$"), digits + upper)
        .when(value.rlike("^[a-z0-9]+$"), digits + lower)
        .when(value.rlike("^[A-Za-z0-9]+$"), digits + upper + lower)
        .otherwise("+-/" + digits + upper + "_" + lower)
    )


def randomness(value: Column) -> Column:
    """P-value of the hypothesis that a value was drawn evenly from its
    alphabet: the smallest of the three tests', times three. Null without an
    alphabet."""
    value = F.regexp_replace(value, "=+$", "")
    alphabet = _alphabet(value)
    n, size = F.length(value).cast("double"), F.length(alphabet).cast("double")

    squares = F.aggregate(
        F.array_distinct(F.split(value, "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2)),
    )
    free = size - 1
    # the cube root of chi-squared over its freedom is nearly normal
    chi = F.greatest(squares * size / n - n, F.lit(0.0))
    uneven = _upper_tail((F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))

    places = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c) - (size + 1) / 2)
    first = F.struct(*[F.lit(x).alias(k) for k, x in (("last", 0.0), ("runs", 0.0), ("high", 0.0), ("product", 0.0), ("square", 0.0))])

    def walk(seen: Column, place: Column) -> Column:
        turned = (place > 0) != (seen["last"] > 0)
        return F.struct(
            place.alias("last"),
            (seen["runs"] + F.when(turned | (seen["square"] == 0), 1.0).otherwise(0.0)).alias("runs"),
            (seen["high"] + F.when(place > 0, 1.0).otherwise(0.0)).alias("high"),
            (seen["product"] + seen["last"] * place).alias("product"),
            (seen["square"] + place * place).alias("square"),
        )

    def judge(seen: Column) -> Column:
        high, low = seen["high"], n - seen["high"]
        expected = 2 * high * low / n + 1
        spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
        runs = F.when((high * low > 0) & (spread > 0), 2 * _upper_tail(F.abs(seen["runs"] - expected) / spread))
        serial = 2 * _upper_tail(F.abs(seen["product"] / seen["square"]) * F.sqrt(n))
        # all characters in one half of the alphabet is a single run
        return F.least(F.coalesce(runs, F.pow(F.lit(2.0), 1 - n)), serial)

    ordered = F.aggregate(places, first, walk, judge)
    return F.when(alphabet.isNotNull(), F.least(F.lit(1.0), 3 * F.least(uneven, ordered)))


def _length_class(length: Column) -> Column:
    return sum(((length >= n).cast("int") for n in LENGTHS[1:]), F.lit(0))


def _step(p: Column) -> Column:
    """Small p-values have high steps."""
    return F.floor(-F.log10(F.greatest(p, F.lit(1e-15))) * STEPS).cast("int")


def _rejected_from(candidates: DataFrame, rate: float) -> dict[int, int]:
    """Per class of lengths, the lowest step at which randomness is rejected.
    The counts have at most a few hundred rows per class."""
    counts = candidates.groupBy("length_class", "step").count().collect()
    bounds = {}
    for kind in {r["length_class"] for r in counts}:
        own = sorted(((r["step"], r["count"]) for r in counts if r["length_class"] == kind), reverse=True)
        total, seen = sum(n for _, n in own), 0
        for step, n in own:
            seen += n
            if 10 ** (-step / STEPS) <= rate * seen / total:
                bounds[kind] = step
    return bounds


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rate: float = 0.05) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``. Spans have ``kind``,
    ``start`` and ``end`` (code points, end exclusive), ordered by start and
    then by kind as in ``KINDS``.

    ``rate`` bounds the share of truly random values among those that the
    tests reject. Candidates that overlap a pattern's match are left to it.
    Null and empty texts have no spans; repeated rows each keep their row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(doc_id).alias("doc_id"),
        _matches(body, ASSIGN, lambda _, value: F.length(value) >= 6).alias("assign"),
        _matches(body, ACCESS, lambda whole, _: F.length(whole) >= 20).alias("access"),
        _matches(body, HEX, lambda whole, _: F.lit(True)).alias("hex"),
        _matches(body, CANDIDATE, lambda _, value: value.rlike("[0-9]") & value.rlike("[A-Za-z]")).alias("random"),
    )
    tested = F.transform(
        "random",
        lambda c: F.struct(
            c["start"],
            c["end"],
            _length_class(F.length(c["value"])).alias("length_class"),
            _step(randomness(c["value"])).alias("step"),
        ),
    )
    found = materialize(docs.sparkSession, found.withColumn("random", tested), "secret-scan", "found")
    bounds = _rejected_from(found.select(F.inline("random")), rate)
    known = F.concat(*[F.transform(k, lambda s: F.struct(s["start"], s["end"])) for k in KINDS[:-1]])

    def is_secret(c: Column) -> Column:
        rejected = reduce(
            lambda any_, b: any_ | ((c["length_class"] == b[0]) & (c["step"] >= b[1])), bounds.items(), F.lit(False)
        )
        return ~rejected & ~F.exists(known, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

    def of_kind(order: int, found_here: Column) -> Column:
        return F.transform(
            found_here, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"))
        )

    by_kind = [F.col(k) for k in KINDS[:-1]] + [F.filter("random", is_secret)]
    spans = F.concat(*[of_kind(k, found_here) for k, found_here in enumerate(by_kind)])
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.array_sort(spans), lambda s: F.struct(F.get(names, s["order"]).alias("kind"), s["start"], s["end"])
    )
    return found.select("doc_id", named.alias("spans"))
