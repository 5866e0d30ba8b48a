import random

import pytest
from pyspark.sql import functions as F

from graphloom.llm.common import numbered
from graphloom.llm.source_mix import apply_mix, mix, targets


def naive_targets(sizes, weights=(5, 2, 1)):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        rest = left - sum(2 * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return share | {s: 2 * sizes[s] for s in full}
        full |= over


def test_sources_reach_their_targets(make_docs):
    rng = random.Random(4)
    sources = [rng.choice(["big"] * 30 + ["a", "B", "é", None, "tiny"]) for _ in range(3000)]
    texts = [None if k % 97 == 0 else " \t".join(["w"] * rng.randint(0, 60)) for k in range(3000)]
    docs = make_docs(texts, source=sources)
    rows = mix(docs).collect()
    sizes = {}
    for source, text in zip(sources, texts):
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    aims = naive_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    assert len(rows) == 3000
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 2
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(aims[source])
        taken[source] += r["copies"] * r["size"]
    for source, aim in aims.items():
        assert abs(taken[source] - aim) <= 120
    assert sorted(mix(docs.repartition(5)).collect()) == sorted(rows)
    mixed = apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_odd_tables(make_docs):
    assert mix(make_docs(["a"]).limit(0)).count() == 0
    assert [r["size"] for r in mix(make_docs(["", None])).collect()] == [0, 0]
    assert mix(make_docs(["a b", "a b"], doc_id=[None, None])).count() == 2


def test_null_and_repeated_ids_are_mixed_by_row(make_docs):
    """Each source gives as many words as the mix takes, whatever the ids."""
    texts = ["w " * 10] * 400
    sources = [("a", "b", "c")[k % 3] for k in range(400)]
    ids = [None if k % 4 else k % 7 for k in range(400)]
    docs = make_docs(texts, doc_id=ids, source=sources).withColumnRenamed("size", "a.b`c")
    found = mix(docs)
    expected = {r["source_size"]: r["n"] for r in found.groupBy("source_size").agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect()}
    mixed = apply_mix(docs)
    assert mixed.columns == docs.columns
    words = {r["source"]: 10 * r["count"] for r in mixed.groupBy("source").count().collect()}
    aims = {r["source"]: r["target"] for r in targets(docs.select("source", F.lit(10).alias("size"))).collect()}
    assert sum(words.values()) == sum(expected.values()) == 6000
    assert all(abs(words[s] - aims[s]) <= 20 for s in aims)


def test_a_stored_table_is_mixed_without_a_copy_of_its_texts(spark, make_docs, tmp_path):
    texts = [f"{k % 50} " + "w " * (k % 9) for k in range(600)]
    ids = [None if k % 5 == 0 else k % 100 for k in range(600)]
    sources = [("a", "b", None)[k % 3] for k in range(600)]
    path = str(tmp_path / "docs")
    make_docs(texts, doc_id=ids, source=sources).write.parquet(path)
    stored = spark.read.parquet(path)
    mixed = apply_mix(stored)
    assert mixed.columns == stored.columns
    files = [spark.read.parquet(f) for f in mixed.inputFiles()]
    assert path in " ".join(mixed.inputFiles()) and all("text" not in f.columns for f in files if path not in f.inputFiles()[0])
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()}
    sizes = stored.select("source", F.regexp_count("text", F.lit(r"\S+")).alias("size"))
    aims = {r["source"]: r["target"] for r in targets(sizes).collect()}
    assert all(abs(words[s] - aims[s]) <= 20 for s in aims)
    assert sorted(map(str, apply_mix(stored).collect())) == sorted(map(str, mixed.collect()))


def test_only_rows_of_plain_files_are_known_by_their_place(spark, make_docs, tmp_path):
    """A row that a query repeats has one place in the files, but counts each time."""
    path = str(tmp_path / "docs")
    make_docs(["a b", "c"]).write.parquet(path)
    stored = spark.read.parquet(path)
    repeated = stored.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(3))))
    for docs, n in ((stored, 2), (repeated, 6), (stored.union(stored), 4)):
        rows = numbered(docs, "nth", "test")
        assert rows.count() == rows.select("nth").distinct().count() == n
    stored.write.json(str(tmp_path / "json"))
    assert numbered(spark.read.json(str(tmp_path / "json")), "nth", "test").select("nth").distinct().count() == 2
