import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm.benchmark_overlap import Words, candidates, contaminated, find_overlap, hash_set, without_spans
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def naive(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        parts = words(item_text)
        n = min(13, len(parts))
        windows = {tuple(parts[k : k + n]) for k in range(len(parts) - n + 1)} if n else set()
        for k in range(len(own) - n + 1):
            if n and tuple(own[k : k + n]) in windows:
                hit.update(range(k, k + n))
                if item is not None:
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("most_bits", [1 << 29, 1 << 15])
def test_hits_match_a_naive_scan(spark, make_docs, odd_texts, most_bits):
    items = [(2, prose(50, 30)), (10, prose(51, 14)), (11, "Tiny ÉÜ item"), (10, prose(52, 20)), (None, prose(53, 20)), (12, None), (13, " -- ")]
    texts = [
        *odd_texts,
        prose(1, 20) + " " + prose(50, 30).upper().replace(" ", ", ") + " x",
        "tiny ÉÜ  ITEM. tiny ÉÜ item, no",
        " ".join(prose(50, 30).split()[5:20]) + " " + prose(51, 14) + prose(53, 20),
        " ".join(prose(50, 30).split()[:12]),
        prose(52, 20) * 3,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_overlap(make_docs(texts), benchmark, most_bits=most_bits)
    for r in found.withColumn("bad", contaminated(F.col("overlap"))).collect():
        expected = naive(texts[r["doc_id"]], items)
        assert (r["overlap"]["n_words"], r["overlap"]["n_hit"], r["overlap"]["items"]) == expected
        assert r["bad"] == (expected[1] > 0 and 20 * expected[1] >= expected[0])


def test_spans_can_be_cut_and_tables_can_be_empty(spark, make_docs):
    item = " ".join(f"w{k}" for k in range(13))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_overlap(make_docs([f"before {item}, after", None]), benchmark)
    cut = found.select("doc_id", without_spans(F.col("text"), F.col("overlap.spans")).alias("t")).collect()
    assert {r["doc_id"]: r["t"] for r in cut} == {0: "before , after", 1: None}
    assert find_overlap(make_docs([item]), benchmark.limit(0)).first()["overlap"]["n_hit"] == 0
    assert find_overlap(make_docs([item]).limit(0), benchmark).count() == 0


def test_the_set_of_hashes_does_not_grow_with_the_benchmark(spark):
    hashes = F.xxhash64("id").alias("hash")
    small, large = (hash_set(spark.range(n).select(hashes), 1 << 20) for n in (20_000, 200_000))
    assert small.nbytes == large.nbytes == 1 << 17
    assert 0 < np.bitwise_count(small).sum() < np.bitwise_count(large).sum()


def test_a_full_set_only_adds_candidates():
    texts = [b"One two, three", None, b"four", b"a b c d e"]
    every = np.full(1 << 12, 255, np.uint8)
    found = candidates(texts, every, [1, 3])
    assert [n for n, _ in found] == [3, 0, 1, 5]
    assert [len(own) for _, own in found] == [4, 0, 1, 8]
    assert found[0][1][-1] == {"start": 0, "length": 3, "words": b"one two three"}


def test_memory_of_a_scan_does_not_grow_with_the_batch():
    text = prose(3, 2000).encode()

    def peak(n):
        texts = [text] * n
        tracemalloc.start()
        found = candidates(texts, np.zeros(1 << 12, np.uint8), [5, 13])
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert [words for words, _ in found] == [2000] * n
        return most

    peak(400)  # fills the tables that are kept
    assert peak(1600) < 1.5 * peak(400)


@pytest.mark.parametrize("most", [1, 15, 40])
def test_blocks_of_texts_change_nothing(monkeypatch, most):
    texts = [b"One two, three", None, b"", b"four", b"a b c d e", b"one two three"]
    every = np.full(1 << 12, 255, np.uint8)
    whole = candidates(texts, every, [1, 3])
    monkeypatch.setattr("graphloom.llm.benchmark_overlap.TEXT_BYTES", most)
    assert candidates(texts, every, [1, 3]) == whole
    assert candidates([], every, [1, 3]) == []


def test_a_window_has_one_hash_wherever_it_stands(monkeypatch):
    monkeypatch.setattr("graphloom.llm.benchmark_overlap.BLOCK", 7)
    words = Words([prose(4, 100).encode(), b"x " * 30, prose(4, 100).encode()])
    by_window: dict = {}
    for n, first, hashes in words.hashes([2, 13]):
        for k, h in enumerate(hashes.tolist()):
            by_window.setdefault(words.window(first + k, n), set()).add(h)
    assert all(len(h) == 1 for h in by_window.values())
    assert len(set.union(*by_window.values())) == len(by_window)


def test_columns_with_the_names_used_inside_stay(spark, make_docs):
    names = ["row_key", "scanned", "hit", "row", "words", "start"]
    docs = make_docs(["one two three", "other"]).select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    benchmark = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in find_overlap(docs, benchmark).collect()}
    assert [rows[k]["overlap"]["n_hit"] for k in (0, 1)] == [2, 0]
    assert all(r[n] == n for r in rows.values() for n in names)
