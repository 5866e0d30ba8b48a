"""Near-copy classes by SimHash fingerprints, found with pivot distance tables.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it set. Fingerprints within ``max_bits`` differing bits are
linked, and linked fingerprints form classes.

Finding the links without comparing everything with everything:

* fingerprints that differ in at most ``b`` bits agree in at least three of
  ``b + 3`` blocks of bits, so only those that share such a key can be linked;
* among those, a table of Hamming distances to reference fingerprints (the
  pivots) discards pairs: by the triangle inequality, two fingerprints within
  ``b`` bits have distances to every pivot that differ by at most ``b``;
* the surviving pairs are verified bit by bit.

A key shared by more than ``crowd`` fingerprints is not compared pairwise.
Its fingerprints are joined to all values within half of ``max_bits`` of them
instead: two fingerprints are linked exactly if they share such a value. That
takes a fixed number of rows per fingerprint, so no group is ever squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.common import fresh
from graphloom.operators.components import connected_components
from graphloom.state import materialize

HASH_SEED = 42


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 for null or no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """``docs`` plus the 64-bit fingerprint of each text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(into, of(F.col(text).cast("binary")))


def _pivots(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, n, np.uint64)


def _block_keys(max_bits: int) -> list[int]:
    """Masks of every choice of three of ``max_bits + 3`` blocks of bits."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def _classes(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item linked to it through (a, b)."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        before = low.copy()
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if (low == before).all():
            return low


def _compare(keys: np.ndarray, prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links between fingerprints of equal key, each fingerprint tied to the
    smallest of its class here. Both arrays are sorted by key."""
    distances = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)
    left, right, at, gap = [], [], np.arange(len(keys)), 0
    while True:
        gap += 1
        at = at[at + gap < len(keys)]
        at = at[keys[at] == keys[at + gap]]
        if not len(at):
            break
        near = at[np.abs(distances[at] - distances[at + gap]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + gap]) <= max_bits]
        left.append(near)
        right.append(near + gap)
    if not left:
        return pd.DataFrame({"src": [], "dst": []}, dtype="int64")
    low = _classes(len(keys), np.concatenate(left), np.concatenate(right))
    tied = np.flatnonzero(low != np.arange(len(keys)))
    return pd.DataFrame({"src": prints[tied].view(np.int64), "dst": prints[low[tied]].view(np.int64)})


def links(prints: DataFrame, max_bits: int = 2, n_pivots: int = 16, crowd: int = 4096) -> DataFrame:
    """Links ``(src, dst)`` whose connected components are those of all pairs
    within ``max_bits`` bits. ``prints`` has distinct values ``fingerprint``."""
    pivots = _pivots(n_pivots)
    spark = prints.sparkSession

    def per_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key. The last key of a batch may go on in the
        next one, so its rows wait, unless they are a crowd: those leave as
        they come, without a partner."""
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        crowded = None
        for batch in batches:
            keys, values = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            if crowded is not None:
                same = keys == crowded
                yield pd.DataFrame({"src": values[same].view(np.int64), "dst": None})
                keys, values = keys[~same], values[~same]
                if not len(keys):
                    continue
                crowded = None
            keys, values = np.concatenate([held_keys, keys]), np.concatenate([held, values])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(starts, append=len(keys))
            large = np.repeat(sizes > crowd, sizes)
            yield pd.DataFrame({"src": values[large].view(np.int64), "dst": None})
            last = starts[-1]
            if large[-1]:
                crowded, last = keys[-1], len(keys)
            ready = ~large[:last]
            yield _compare(keys[:last][ready], values[:last][ready], pivots, max_bits)
            held_keys, held = keys[last:], values[last:]
        yield _compare(held_keys, held, pivots, max_bits)

    fp = F.col("fingerprint")
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_keys(max_bits)]
    keyed = prints.select(
        fp, F.explode(F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key")
    )
    found = materialize(
        spark,
        keyed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInPandas(per_key, "src long, dst long"),
        "near-copies",
        "links",
    )
    # the crowds: values that differ from a fingerprint in at most half of max_bits
    crowds = found.where(F.col("dst").isNull()).select("src").distinct()
    flips = [sum(1 << b for b in bits) for r in range(1, (max_bits + 1) // 2 + 1) for bits in combinations(range(64), r)]
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the reach of a shared value")
    reached = F.transform(
        F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips]), lambda m: F.col("src").bitwiseXOR(m)
    )
    around = crowds.select("src", F.explode(reached).alias("dst"))
    return found.where(F.col("dst").isNotNull()).unionByName(around)


def near_copy_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents that can be
    reached over links, the document's own included. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows with equal ids each keep
    their row; a null id is never the smallest unless the class has no other.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _labelled(own, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def _labelled(own: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``own`` without ``text``, plus ``fingerprint``, ``component_id`` and
    ``label``, which tells classes apart even where ids repeat or are null."""
    spark = own.sparkSession
    marked = materialize(spark, fingerprints(own, "text", shingle).drop("text"), "near-copies", "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    tied = links(firsts.select("fingerprint"), max_bits)
    classes = connected_components(spark, tied, job="near-copy-classes").withColumnRenamed("id", "fingerprint")
    labelled = firsts.join(classes, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    of_print = labelled.join(smallest, "label").select("fingerprint", "component_id", "label")
    return marked.join(of_print, "fingerprint")


def drop_near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The document with the smallest id of each near-copy class, all columns kept.

    Null ids come last. Of different texts with that id in one class, an
    arbitrary but fixed one is kept.
    """
    row, kept_id, kept_row = (fresh(docs, name) for name in ("text_hash", "kept_id", "kept_hash"))
    text_hash = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_hash.alias("row"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    first = _labelled(own, shingle, max_bits).groupBy("label").agg(F.min(place).alias("first"))
    first = first.select(F.col("first.doc_id").alias(kept_id), F.col("first.row").alias(kept_row))
    same = F.col(doc_id).eqNullSafe(F.col(kept_id)) & (F.col(row) == F.col(kept_row))
    return docs.withColumn(row, text_hash).join(first, same, "left_semi").dropDuplicates([doc_id, row]).drop(row)
