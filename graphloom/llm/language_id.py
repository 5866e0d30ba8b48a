"""Language identification with multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a space, and every run
of one to three characters that holds a letter is hashed into one of
``n_buckets`` buckets. Training counts buckets per language on the executors,
so the driver receives at most ``n_buckets`` numbers per language. The matrix
of log probabilities then travels to the executors, where numpy scores whole
batches: each n-gram picks its bucket's row and the rows of a text are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
UNKNOWN = "und"
#: N-gram scores held in memory at a time.
BLOCK = 4_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(texts: list[str], n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams and the index of the text each belongs to, in
    blocks of bounded size. A text is followed by spaces, and no n-gram reaches
    into the next text."""
    gap = " " * (max(ORDERS) - 1)
    start = 0
    while start < len(texts):
        end, size = start, 0
        parts = []
        while end < len(texts) and (size < BLOCK // 4 or end == start):
            parts.append(texts[end].lower() + gap)
            size += len(parts[-1])
            end += 1
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(start, end), [len(p) for p in parts])
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        for order in ORDERS:
            n = len(codes) - order + 1
            mixed, some = np.full(n, order, np.uint64), np.zeros(n, bool)
            for k in range(order):
                mixed = (mixed + codes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
                some |= letter[k : k + n]
            some &= owner[:n] == owner[order - 1 :]
            yield (mixed[some] % np.uint64(n_buckets)).astype(np.int64), owner[:n][some]
        start = end


@dataclass
class LanguageModel:
    """Languages and, per bucket, each language's log probability."""

    languages: list[str]
    prior: np.ndarray
    log_prob: np.ndarray

    def score(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its posterior probability."""
        total = np.zeros((len(texts), len(self.languages)))
        seen = np.zeros(len(texts), bool)
        step = max(1, BLOCK // max(1, len(self.languages)))
        for buckets, owner in _ngrams(texts, len(self.log_prob)):
            for a in range(0, len(buckets), step):
                own = owner[a : a + step]
                first = np.flatnonzero(np.diff(own, prepend=-1))
                total[own[first]] += np.add.reduceat(self.log_prob[buckets[a : a + step]], first, axis=0, dtype=float)
                seen[own[first]] = True
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        total += self.prior
        best = total.argmax(axis=1)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        names = [self.languages[b] if s else UNKNOWN for b, s in zip(best, seen, strict=True)]
        return names, np.where(seen, 1 / odds.sum(axis=1), 0.0)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", n_buckets: int = 1 << 16) -> LanguageModel:
    """Fit the model on every row of ``docs`` with a text and a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for name, group in batch.groupby("lang"):
                sums = counts.setdefault(name, np.zeros(n_buckets, np.int64))
                rows[name] = rows.get(name, 0) + len(group)
                for buckets, _ in _ngrams(group["text"].tolist(), n_buckets):
                    sums += np.bincount(buckets, minlength=n_buckets)
        for name, sums in counts.items():
            some = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": name, "bucket": np.append(some, -1), "n": np.append(sums[some], rows[name])})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    found = (
        labelled.mapInPandas(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(found["lang"].unique())
    counts = np.zeros((n_buckets + 1, len(languages)))
    counts[found["bucket"], [languages.index(x) for x in found["lang"]]] = found["n"]
    smoothed = counts[:-1] + 0.5
    return LanguageModel(
        languages,
        np.log(counts[-1] / max(1, counts[-1].sum())),
        np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32),
    )


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` plus the column ``into``: a struct of ``lang`` and ``score``.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text when the model knows no language.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.score(texts.fillna("").tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return docs.withColumn(into, predict(F.col(text)))
