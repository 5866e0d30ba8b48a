"""Component methods against exact labels and a small union-find."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphloom.operators import components as C
from graphloom.operators import messages as M
from graphloom.operators import skew
from graphloom.operators.graph import complete_vertices, range_vertices

MAX_ID = 2**63 - 1
TOY_EDGES = [(0, 1), (1, 2), (2, 0), (6, 7), (4, 5), (1, 9), (8, 1), (9, 10)]


def as_dict(df):
    return {r["id"]: r["label"] for r in df.collect()}


def union_find(n_ids, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x in n_ids:
        find(x)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


@pytest.fixture(scope="module")
def toy(spark):
    edges = spark.createDataFrame(TOY_EDGES, "src long, dst long")
    vertices = complete_vertices(range_vertices(spark, 10), edges, MAX_ID)
    return vertices, edges


def test_toy_graph_smallest_id(spark, toy):
    vertices, edges = toy
    got = as_dict(C.connected_components(spark, edges, vertices))
    assert got == {0: 0, 1: 0, 2: 0, 8: 0, 9: 0, 10: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6}


def test_toy_graph_messages_keep_isolated(spark, toy):
    vertices, edges = toy
    got = as_dict(M.components_by_messages(spark, vertices, edges))
    assert got == {0: 0, 1: 0, 2: 0, 8: 0, 9: 0, 10: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6}


def test_toy_graph_join_drops_isolated(spark, toy):
    vertices, edges = toy
    result = C.components_by_join_rounds(spark, vertices, edges)
    assert [t["n_changed"] for t in result.trace[1:]] == [7, 3, 1, 0]
    got = as_dict(C.components_by_join(spark, vertices, edges))
    assert got == {0: 0, 1: 0, 2: 0, 8: 0, 9: 0, 10: 0, 4: 4, 5: 4, 6: 6, 7: 6}


def test_undeclared_bridge(spark):
    v = spark.createDataFrame([(i, i) for i in [1, 2, 3, 5, 9]], "id long, label long")
    e = spark.createDataFrame([(1, 2), (2, 4), (4, 3), (5, 5)], "src long, dst long")
    assert as_dict(C.components_by_join(spark, v, e)) == {1: 1, 2: 1, 3: 1111, 4: 1111, 5: 5}
    assert as_dict(C.components_by_join(spark, v, e, missing_label=None)) == {1: 1, 2: 1, 3: None, 4: None, 5: 5}
    assert as_dict(C.connected_components(spark, e, v)) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 9: 9}


def test_custom_seeds(spark):
    v = spark.createDataFrame([(1, 50), (2, 7), (3, 7), (4, 99)], "id long, label long")
    e = spark.createDataFrame([(1, 2), (3, 4)], "src long, dst long")
    assert set(as_dict(M.components_by_messages(spark, v, e)).values()) == {7}
    assert set(as_dict(C.components_by_join(spark, v, e)).values()) == {7}
    assert as_dict(C.connected_components(spark, e, v)) == {1: 1, 2: 1, 3: 3, 4: 3}
    members = C.component_members(C.components_by_join(spark, v, e)).collect()
    assert [(r["label"], r["members"], r["size"]) for r in members] == [(7, [1, 2, 3, 4], 4)]


def test_propagate_max(spark, toy):
    vertices, edges = toy
    v = vertices.select("id", vertices["id"].alias("label"))
    got = as_dict(M.propagate_max_label(spark, v, edges))
    assert got == {0: 10, 1: 10, 2: 10, 8: 10, 9: 10, 10: 10, 3: 3, 4: 5, 5: 5, 6: 7, 7: 7}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), n=st.integers(2, 40), m=st.integers(0, 60))
def test_random_graphs_match_union_find(spark, seed, n, m):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    expected = union_find(range(n), edges)
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(i, i) for i in range(n)], "id long, label long")
    assert as_dict(C.connected_components(spark, e, v)) == expected
    assert as_dict(M.components_by_messages(spark, v, e)) == expected
    joined = as_dict(C.components_by_join(spark, v, e))
    touched = {x for pair in edges for x in pair}
    assert joined == {x: expected[x] for x in touched}


def test_grouped_graphs_do_not_mix(spark):
    e = spark.createDataFrame([(1, 5, 6), (2, 6, 7), (2, 1, 7)], "g int, src long, dst long")
    got = {(r["g"], r["id"]): r["label"] for r in C.connected_components(spark, e, by=["g"]).collect()}
    assert got == {(1, 5): 5, (1, 6): 5, (2, 6): 1, (2, 7): 1, (2, 1): 1}


def test_resume_after_stop(spark):
    from graphloom.state import fingerprint, run_rounds

    key = fingerprint("resume-test", random.random())
    calls = []

    def initial(prep):
        return spark.range(3).select(F.col("id"), F.lit(0).alias("k"))

    def step(state, k, prep):
        calls.append(k)
        if k == 3 and len(calls) == 3:
            raise RuntimeError("stopped")
        return state.select("id", F.lit(k).alias("k"))

    def metrics(k):
        return {"n": F.count(F.lit(1))}

    with pytest.raises(RuntimeError):
        run_rounds(spark, "resume-test", key, initial, step, metrics, lambda t, k: k >= 5, 10)
    result = run_rounds(spark, "resume-test", key, initial, step, metrics, lambda t, k: k >= 5, 10)
    assert result.resumed_from == 2
    assert calls == [1, 2, 3, 3, 4, 5]
    assert {r["k"] for r in result.state.collect()} == {5}
    fresh = run_rounds(spark, "resume-test", key, initial, step, metrics, lambda t, k: k >= 5, 10)
    assert fresh.resumed_from is None


def test_resume_in_another_process_and_with_changed_input(spark, tmp_path):
    """The key of a loop over files survives a restart and follows the files."""
    import subprocess
    import sys

    from graphloom.state import plan_key

    path = str(tmp_path / "links")
    spark.range(5).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).write.parquet(path)
    key = plan_key(spark.read.parquet(path).where("src > 1"))
    code = (
        "from pyspark.sql import SparkSession; from graphloom.state import plan_key;"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate();"
        f"print('KEY', plan_key(s.read.parquet({path!r}).where('src > 1')))"
    )
    said = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300).stdout
    assert f"KEY {key}" in said
    spark.range(9).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).write.mode("overwrite").parquet(path)
    assert plan_key(spark.read.parquet(path).where("src > 1")) != key


def test_hub_of_a_star_is_spread(spark):
    """No task of a contraction round joins the whole star."""
    n = 40_000
    pairs = spark.range(1, n).select(F.col("id").alias("hi"), F.lit(0).cast("long").alias("lo"))
    n_salts = skew.salt_count(spark)
    hot = skew.hot_senders(pairs, [], "lo", n_salts)
    known = C._with_minimum(pairs, "lo", hot, [], n_salts)
    assert known.count() == n - 1
    salted = skew.salt_edges(pairs, hot, [], "lo", "hi", n_salts).groupBy("salt").count().collect()
    assert max(r["count"] for r in salted) < 2 * n / n_salts
    labels = C.connected_components(spark, pairs.select(F.col("hi").alias("src"), F.col("lo").alias("dst")))
    assert labels.where("label <> 0").count() == 0
