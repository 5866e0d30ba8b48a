"""The manifest of small tables, compared with trees built node by node."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from graphloom.llm.dataset_manifest import folded, leaf_digest, manifest, siblings_digest

FIELDS = ["doc_id", "source", "lang", "text"]


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root, and for each node its siblings from the bottom up."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, k in zip(paths, at):
            start = k // 16 * 16
            path.append(("".join(level[start:k]), "".join(level[k + 1 : start + 16])))
        level = [sha("".join(level[k : k + 16])) for k in range(0, len(level), 16)]
        at = [k // 16 for k in at]
    return level[0], paths


def naive(rows):
    def null_first(v):
        return (v is not None, v.encode() if isinstance(v, str) else v or 0)

    ordered = sorted(rows, key=lambda r: (null_first(r[1]), null_first(r[0]), leaf(r)))
    groups = [list(g) for _, g in groupby(ordered, key=lambda r: r[1])]
    trees = [climb([leaf(r) for r in g]) for g in groups]
    root, above = climb([subroot for subroot, _ in trees])
    return sorted(
        (r[0] is not None, r[0] or 0, leaf(r), subroot, root, sha("".join(a + b for a, b in path + up)))
        for g, (subroot, paths), up in zip(groups, trees, above)
        for r, path in zip(g, paths)
    )


# group sizes around the width of a run and of a block
@pytest.mark.parametrize("sizes", [[1], [2, 1], [16, 17, 1], [256, 257, 16, 4100, 5], [3] * 40])
def test_manifest_matches_trees_built_by_hand(spark, sizes):
    names = [None, "", "Z", "a", "é", *[f"s{k}" for k in range(40)]]
    rows = [(k * 7 % 5003, names[g], None if k % 5 else "en", None if k % 11 == 3 else f"Text {k} É" * (k % 3))
            for g, n in enumerate(sizes) for k in range(n)]
    rows += rows[:1] + [(None, names[0], None, None)]  # a repeated row and one without an id
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, lang string, text string, place int, node int")
    found = manifest(docs.repartition(4), FIELDS, carry=["place"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "siblings", "place"]
    out = found.withColumn("proof", siblings_digest(F.col("siblings"))).withColumn("again", folded(F.col("leaf"), F.col("siblings")))
    out = out.collect()
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"], r["subroot"], r["root"], r["proof"]) for r in out) == naive(rows)
    assert all(r["again"] == r["root"] for r in out)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(k, "s", "en", f"Text {k}") for k in range(20)], "doc_id long, source string, lang string, text string")
    changed = leaf_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.lower("text")])
    found = manifest(docs.withColumn("changed", changed), FIELDS, carry=["changed"])
    assert found.where(folded(F.col("changed"), F.col("siblings")) == F.col("root")).count() == 0


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, source string, lang string, text string"), FIELDS).count() == 0
