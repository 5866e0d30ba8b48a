"""Collocations of each language, found by sampling and exact counting.

Toivonen's method. The phrases of a random sample of the texts are counted, and
those above a lowered bound are proposed. One pass over all texts then counts
the proposed phrases and their negative border: phrases that were not proposed
although both of their parts were (for a single word there are no parts, so all
words are counted). If a border phrase turns out to be frequent, the sample has
missed it, and longer phrases may have been missed with it. An expansion pass
counts every phrase of frequent words that holds a missed one. After that the
result is closed: a frequent phrase that neither pass counted would need a
frequent part that neither pass counted, down to a single word.

These passes count 64-bit keys. Phrases that share a key only make it more
frequent, so no frequent phrase is lost, and a last pass counts the phrases of
all frequent keys word by word.

Sets of keys travel as bitmaps of bounded size. Two keys on one bit only make a
pass count more than it must: which pass counts a key follows from the bitmaps
alone, so no occurrence is lost or counted twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.state import materialize

#: Characters that end a piece of text become line breaks, A-Z become a-z.
_PLAIN = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else c | 32 if 65 <= c <= 90 else c for c in range(256))
#: Stands between pieces. No UTF-8 text holds this byte.
_GAP = b"\xff"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text split into words at a time.
BLOCK = 2_500_000
#: Bits in one row of Spark's bitmap functions.
_ROW_BITS = 32_768


def split_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one row of words: each place as a number into the distinct
    words, these, and whether the place holds a word or the end of a piece."""
    data = b"\n".join([t or b"" for t in texts]).translate(_PLAIN).replace(b"\n", b" " + _GAP + b" ")
    ends = np.array([0, len(data)], np.int64)
    whole = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
    coded = pc.ascii_split_whitespace(whole).values.dictionary_encode()
    words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy().astype(np.int64)
    return codes, words, np.array([w not in (b"", _GAP) for w in words], bool)[codes]


class Phrases:
    """The phrases of up to ``longest`` words in some texts of one language."""

    def __init__(self, language: str, texts: list[bytes | None], longest: int):
        self.codes, self.words, is_word = split_words(texts)
        own = pd.util.hash_array(np.array([language], dtype=object), categorize=False)[0]
        hashes = (pd.util.hash_array(self.words, categorize=False) ^ own)[self.codes]
        #: by number of words: whether a phrase starts at a place, and its 64-bit key
        self.valid, self.keys = {1: is_word}, {1: hashes}
        for k in range(2, longest + 1):
            key = self.keys[k - 1][:-1] * _FACTOR + hashes[k - 1 :]
            self.keys[k] = key ^ (key >> np.uint64(29))
            self.valid[k] = self.valid[k - 1][:-1] & is_word[k - 1 :]

    def bordered(self, proposed: np.ndarray) -> dict[int, np.ndarray]:
        """Places of the proposed phrases and of their negative border."""
        wanted = {1: self.valid[1]}
        for k in list(self.keys)[1:]:
            part = holds(proposed, self.keys[k - 1])
            wanted[k] = self.valid[k] & part[:-1] & part[1:]
        return wanted

    def expanded(self, proposed: np.ndarray, missed: np.ndarray) -> dict[int, np.ndarray]:
        """Places of the phrases of known words that hold a missed phrase,
        without those that the first pass has counted."""
        before = self.bordered(proposed)
        words = known = holds(proposed, self.keys[1]) | holds(missed, self.keys[1])
        touched, wanted = np.zeros(len(self.codes), bool), {}
        for k in list(self.keys)[1:]:
            part = touched | holds(missed, self.keys[k - 1])
            touched = part[:-1] | part[1:]
            known = known[:-1] & words[k - 1 :]
            wanted[k] = self.valid[k] & touched & known & ~before[k]
        return wanted

    def counts(self, wanted: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct phrases at the wanted places and how often each stands there."""
        phrases, n = [], []
        for k, mask in wanted.items():
            at = np.flatnonzero(mask)
            number = self.codes[at]
            for j in range(1, k):  # exact: both factors stay below the number of places
                if j > 1:
                    number = np.unique(number, return_inverse=True)[1]
                number = number * len(self.words) + self.codes[at + j]
            _, first, count = np.unique(number, return_index=True, return_counts=True)
            text = self.words[self.codes[at[first]]]
            for j in range(1, k):
                text = text + b" " + self.words[self.codes[at[first] + j]]
            phrases.append(text)
            n.append(count)
        return np.concatenate(phrases), np.concatenate(n)


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a bitmap has the bits of the keys."""
    at = keys & np.uint64(len(bits) * 8 - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bitmap(keys: DataFrame, most_bits: int) -> np.ndarray:
    """A bitmap of the column ``key``, at least sixteen bits a key up to
    ``2 ** most_bits`` bits. It comes to the driver in rows of 4 KB."""
    bits = min(most_bits, max(15, math.ceil(math.log2(16 * keys.count() + 1))))
    place = F.col("key").bitwiseAND((1 << bits) - 1) + 1
    rows = (
        keys.groupBy(F.bitmap_bucket_number(place).alias("row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    out = np.zeros(((1 << bits) // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for r in rows:
        out[r["row"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return out.ravel()


def _blocks(batches: Iterator[pd.DataFrame], longest: int) -> Iterator[tuple[str, Phrases]]:
    """The phrases of each language, for about ``BLOCK`` bytes of text at a time."""
    for batch in batches:
        for language, group in batch.groupby("lang", sort=False):
            ends = group["text"].str.len().cumsum()
            for _, block in group.groupby(ends // BLOCK, sort=False):
                yield language, Phrases(language, block["text"].tolist(), longest)


def frequent_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = 30,
    longest: int = 4,
    sample: float = 0.25,
    most_bits: int = 27,
) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, f)`` for every phrase of up to ``longest`` words that a
    language holds at least ``least`` times, and ``(lang, n)``, its words in all.

    Phrases stand within a piece of text between punctuation or line breaks, in
    ASCII lower case, their words joined by one space. Null texts hold nothing;
    texts without a language count as ``und``. Repeated rows count each.
    """
    spark = docs.sparkSession
    own = docs.where(F.length(text) > 0).select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")
    )
    expected = least * sample
    lowered = max(1, math.ceil(expected - 1.65 * math.sqrt(expected)))

    def sampled(name: str, lengths: range, pairs=None) -> DataFrame:
        """Keys of the sample's phrases of these lengths that are frequent enough.
        With ``pairs``, only phrases whose word pairs are in that bitmap count."""

        def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, found in _blocks(batches, lengths[-1]):
                for k in lengths:
                    mask = found.valid[k]
                    if pairs is not None:
                        pair = holds(pairs.value, found.keys[2])
                        for j in range(k - 1):
                            mask = mask & pair[j : j + len(mask)]
                    key, n = np.unique(found.keys[k][mask], return_counts=True)
                    yield pd.DataFrame({"key": key.view(np.int64), "n": n})

        keys = own.sample(sample, 3).mapInPandas(propose, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        return materialize(spark, keys.where(F.col("n") >= lowered).select("key"), "phrases", name)

    def counted(name: str, proposed, missed=None) -> DataFrame:
        """Keys that all texts hold often enough, of one pass."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, found in _blocks(batches, longest):
                first = missed is None
                wanted = found.bordered(proposed.value) if first else found.expanded(proposed.value, missed.value)
                for k, at in wanted.items():
                    key, n = np.unique(found.keys[k][at], return_counts=True)
                    yield pd.DataFrame({"key": key.view(np.int64), "n": n})

        keys = own.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        return materialize(spark, keys.where(F.col("n") >= least).select("key"), "phrases", name)

    keys = sampled("proposed", range(1, min(longest, 2) + 1))
    if longest > 2:
        pairs = spark.sparkContext.broadcast(_bitmap(keys, most_bits))
        keys = keys.unionByName(sampled("proposed-long", range(3, longest + 1), pairs))
    proposed = spark.sparkContext.broadcast(_bitmap(keys, most_bits))
    frequent = counted("first", proposed)

    @F.pandas_udf("boolean")
    def is_proposed(key: pd.Series) -> pd.Series:
        return pd.Series(holds(proposed.value, key.to_numpy().view(np.uint64)))

    failures = materialize(spark, frequent.where(~is_proposed("key")), "phrases", "missed")
    if not failures.isEmpty():
        missed = spark.sparkContext.broadcast(_bitmap(failures, most_bits))
        frequent = frequent.unionByName(counted("expansion", proposed, missed))
    wanted = spark.sparkContext.broadcast(_bitmap(frequent, most_bits))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, found in _blocks(batches, longest):
            phrase, n = found.counts({k: found.valid[k] & holds(wanted.value, keys) for k, keys in found.keys.items()})
            yield pd.DataFrame({"lang": language, "phrase": phrase, "n": n})
            # a row without a phrase counts all words
            yield pd.DataFrame({"lang": [language], "phrase": [None], "n": [int(found.valid[1].sum())]})

    spelled = own.mapInPandas(spell, "lang string, phrase binary, n long")
    spelled = spelled.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("f"))
    is_total = F.col("phrase").isNull()
    spelled = materialize(spark, spelled.where(F.col("f") >= F.when(is_total, 1).otherwise(least)), "phrases", "spelled")
    return spelled.where(~is_total), spelled.where(is_total).select("lang", F.col("f").alias("n"))


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = 30,
    longest: int = 4,
    top: int = 2000,
    **how,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top``
    phrases of two or more words by how firmly they hold together.

    A phrase that stands ``a`` times is cut after its first ``k`` words into
    parts that stand ``l`` and ``r`` times. Its score is that of the cut with
    the lowest ``2000000 * a / (l + r)``, rounded down. A phrase inside a longer
    one that stands at least four fifths as often is left out. ``n`` is the
    language's number of words. For null and repeated rows see
    :func:`frequent_phrases`.
    """
    found, sizes = frequent_phrases(docs, text, lang, least, longest, **how)
    words = F.split("phrase", " ")
    phrases = found.withColumn("words", words).where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    def parts(name: str, count: str) -> DataFrame:
        return found.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", F.col("f").alias("a"), "k", part(1, F.col("k")).alias("head"),
                     part(F.col("k") + 1, F.size("words")).alias("tail"))
    cut = cut.join(parts("head", "l"), ["lang", "head"]).join(parts("tail", "r"), ["lang", "tail"])
    # decimals: the product may pass 64 bits
    score = F.expr("2000000BD * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = [(i, k) for k in range(2, longest) for i in range(1, longest - k + 2)]
    held = F.array(*[F.when(F.size("words") >= F.greatest(F.lit(i + k - 1), F.lit(k + 1)), part(i, k)) for i, k in inner])
    around = (
        phrases.select("lang", F.explode(held).alias("phrase"), "f")
        .where(F.col("phrase").isNotNull())
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longer"))
    )
    kept = lowest.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (5 * F.col("longer") < 4 * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
