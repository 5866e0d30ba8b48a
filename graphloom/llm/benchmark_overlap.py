"""Benchmark decontamination: find test items inside training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, in ASCII
lower case. Every 13 consecutive words of a benchmark item form a window; a
shorter item is one window of all its words. The hashes of all windows travel
to the executors as one set of bits. Each document is scanned once, and the
windows whose hash is in the set are verified word for word by a join with the
windows of the items.

The set has a fixed largest size, so a task's memory does not grow with the
benchmark. Beyond that size more windows reach the join in vain, and the result
stays the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.common import fresh
from graphloom.state import materialize

WINDOW = 13
#: Bytes that separate words become spaces, A-Z become a-z.
_PLAIN = bytes(
    c | 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words hashed at a time.
BLOCK = 50_000
#: Bytes of text split into words at a time; a longer text is split alone.
TEXT_BYTES = 2_000_000
#: Bits in a bitmap of Spark's bitmap functions.
BITMAP = 32_768
#: Largest set of window hashes: 64 MB.
MOST_BITS = 1 << 29
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """1, base, base^2... modulo 2^64."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Words:
    """The words of several texts in one row of bytes, one space behind each. A
    zero byte, which no word holds, stands as a word behind each text."""

    def __init__(self, texts: list[bytes | None]):
        raw = np.frombuffer(b"".join((t or b"").translate(_PLAIN) + b" \0 " for t in texts), np.uint8)
        gap = raw == 32
        self.raw = raw[~(gap & np.append(True, gap[:-1]))]
        self.ends = np.flatnonzero(self.raw == 32)
        self.starts = np.append(0, self.ends + 1)[:-1]
        self.marks = np.flatnonzero(self.raw[self.starts] == 0)
        self.firsts = np.append(0, self.marks + 1)[:-1]

    def hashes(self, lengths: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Hashes of all windows of each length, in blocks: length, first word
        of the block's first window, hashes.

        A prefix sum of bytes times powers gives any window's polynomial by one
        subtraction, and dividing by the power at its start makes it the same
        wherever the window stands.
        """
        for a in range(0, len(self.starts) if lengths else 0, BLOCK):
            base, last = self.starts[a], min(a + BLOCK + max(lengths), len(self.starts)) - 1
            raw = self.raw[base : self.ends[last]]
            size = 1 << len(raw).bit_length()
            back = _powers(pow(_BASE, -1, 1 << 64), size)
            sums = np.append(np.uint64(0), np.cumsum(_VALUES[raw] * _powers(_BASE, size)[: len(raw)]))
            for n in lengths:
                b = min(a + BLOCK, len(self.starts) - n + 1)
                if a < b:
                    starts = self.starts[a:b] - base
                    found = (sums[self.ends[a + n - 1 : b + n - 1] - base] - sums[starts]) * back[starts]
                    yield n, a, (found ^ (found >> np.uint64(29))) * np.uint64(_BASE)

    def window(self, start: int, length: int) -> bytes:
        return self.raw[self.starts[start] : self.ends[start + length - 1]].tobytes()


def _windows_of(texts: pd.Series, window: pd.Series) -> pd.Series:
    """Every window of each text."""
    out = []
    for text, most in zip(texts, window, strict=True):
        words = Words([text])
        length = min(int(most), int(words.marks[0]))
        own = []
        for n, first, hashes in words.hashes([length] if length else []):
            inside = hashes[: max(0, int(words.marks[0]) - n + 1 - first)].view(np.int64).tolist()
            own += [{"length": n, "hash": h, "words": words.window(first + k, n)} for k, h in enumerate(inside)]
        out.append(own)
    return pd.Series(out, dtype=object)


def hash_set(windows: DataFrame, most_bits: int = MOST_BITS) -> np.ndarray:
    """The hashes of ``windows`` as a set of bits, two for each hash, packed in
    bytes. It has 128 bits or more for each window, but never more than
    ``most_bits`` (a power of two from 32,768). Spark gathers it in bitmaps of
    4 KB, so no more than the set itself reaches the driver."""
    bits = min(most_bits, max(BITMAP, 1 << (128 * windows.count()).bit_length()))
    places = F.array(*[F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(bits - 1)) + 1 for k in (0, 32)])
    bit = F.col("bit")
    maps = (
        windows.select(F.explode(places).alias("bit"))
        .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    out = np.zeros((bits // BITMAP, BITMAP // 8), np.uint8)
    for bucket, found in maps.collect():
        out[bucket - 1] = np.frombuffer(found, np.uint8)
    return out.ravel()


def _in_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are in the set."""
    at = np.arange(len(hashes))
    for shift in (0, 32):
        place = (hashes[at] >> np.uint64(shift)) & np.uint64(len(bits) * 8 - 1)
        at = at[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return at


def _blocks(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """Consecutive texts of at most ``TEXT_BYTES`` together, or a longer one alone."""
    start = size = 0
    for k, text in enumerate(texts):
        own = len(text or b"")
        if k > start and size + own > TEXT_BYTES:
            yield texts[start:k]
            start, size = k, 0
        size += own
    if texts:
        yield texts[start:]


def candidates(texts: list[bytes | None], bits: np.ndarray, lengths: list[int]) -> list[tuple[int, list[dict]]]:
    """Per text its number of words and the windows whose hash is in the set.

    The arrays made on the way take several times the bytes they describe, so
    they are made for a block of texts at a time, however large the batch is."""
    out: list[tuple[int, list[dict]]] = []
    for block in _blocks(texts):
        words = Words(block)
        found: list[list[dict]] = [[] for _ in block]
        for n, first, hashes in words.hashes(lengths):
            starts = first + _in_set(bits, hashes)
            owners = np.searchsorted(words.marks, starts)
            inside = starts + n <= words.marks[owners]
            for s, d in zip(starts[inside].tolist(), owners[inside].tolist(), strict=True):
                found[d].append({"start": s - int(words.firsts[d]), "length": n, "words": words.window(s, n)})
        out += zip((words.marks - words.firsts).tolist(), found, strict=True)
    return out


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _merged(spans: pd.Series) -> pd.Series:
    own = [merged([(s["start"], s["end"]) for s in found]) for found in spans]
    return pd.Series([[{"start": a, "end": b} for a, b in found] for found in own], dtype=object)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "overlap",
    window: int = WINDOW,
    most_bits: int = MOST_BITS,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` plus the struct ``into``: ``n_words``, ``n_hit`` (words inside
    any occurring window), ``spans`` (merged word ranges, end exclusive) and
    ``items`` (ids of the items with an occurring window, as sorted strings).

    Null texts have no words, and items without words match nothing. Items
    with equal ids count as one; an item with a null id covers words but is
    not listed. The scanned rows are written once to the checkpoint folder,
    without their text if ``keep_text`` is false; only rows with a candidate are
    joined, so the others are never shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
    windows_of = F.pandas_udf(_windows_of, "array<struct<length:int,hash:long,words:binary>>")
    merge = F.pandas_udf(_merged, "array<struct<start:int,end:int>>")
    windows = items.select("item", F.inline(windows_of("text", F.lit(window))))
    windows = materialize(spark, windows, "benchmark-overlap", "windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most one per window size
    shared = spark.sparkContext.broadcast(hash_set(windows, most_bits))

    @F.pandas_udf("n_words long, found array<struct<start:int,length:int,words:binary>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = candidates(texts.tolist(), shared.value, lengths)
        return pd.DataFrame({"n_words": [n for n, _ in rows], "found": [found for _, found in rows]})

    taken = docs.withColumn(into, F.lit(None))
    row, scanned, hit = (fresh(taken, name) for name in ("row_key", "scanned", "hit"))
    kept = docs.withColumn(scanned, scan(F.col(text).cast("binary"))).withColumn(row, F.monotonically_increasing_id())
    kept = materialize(spark, kept if keep_text else kept.drop(text), "benchmark-overlap", "scanned")

    of_window = windows.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = (
        kept.select(F.col(row).alias("row"), F.inline(F.col(scanned)["found"]))
        .join(of_window, "words")
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(F.col("row").alias(row), F.struct(merge("spans").alias("spans"), "items").alias(hit))
    )

    def reported(spans: Column, found_items: Column) -> Column:
        n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
        return F.struct(
            F.col(scanned)["n_words"].alias("n_words"), n_hit.alias("n_hit"), spans.alias("spans"), found_items.alias("items")
        )

    no_spans, no_items = F.array().cast("array<struct<start:int,end:int>>"), F.array().cast("array<string>")
    some = F.size(F.col(scanned)["found"]) > 0
    clean = kept.where(~some).withColumn(into, reported(no_spans, no_items))
    suspect = kept.where(some).join(hits, row, "left")
    spans, found_items = F.col(hit)["spans"], F.col(hit)["items"]
    suspect = suspect.withColumn(into, reported(F.coalesce(spans, no_spans), F.coalesce(found_items, no_items)))
    return clean.drop(row, scanned).unionByName(suspect.drop(row, scanned, hit))


def contaminated(overlap: Column) -> Column:
    """Whether benchmark windows cover at least a twentieth of a document's words."""
    return (overlap["n_hit"] > 0) & (overlap["n_hit"] * 20 >= overlap["n_words"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the covered words and what stands between them."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(texts, ranges, strict=True):
            if t is not None and found is not None and len(found):
                at = [m.span() for m in _WORD.finditer(t)]
                for a, b in reversed(merged([(s["start"], s["end"]) for s in found])):
                    t = t[: at[a][0]] + t[at[b - 1][1] :]
            out.append(t)
        return pd.Series(out, dtype=object)

    return cut(text, spans)
