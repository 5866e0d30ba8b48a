"""PageRank operators against exact values of small graphs."""

import pytest
from pyspark.sql import functions as F

from graphloom.operators import pagerank as P

FOUR_PAGES = [("a", "c"), ("b", "a"), ("c", "a"), ("c", "d"), ("d", "a"), ("d", "b")]


def ranks(spark, links, rounds):
    edges = spark.createDataFrame(links, "src string, dst string")
    return {r["id"]: r["rank"] for r in P.pagerank(spark, edges, rounds).collect()}


@pytest.mark.parametrize(
    "rounds, expected",
    [
        (0, {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0}),
        (1, {"a": 1.85, "b": 0.575, "c": 1.0, "d": 0.575}),
        (2, {"a": 1.308125, "b": 0.394375, "c": 1.7225, "d": 0.575}),
        (10, {"a": 1.431377984586, "b": 0.463303901264, "c": 1.375822870537, "d": 0.729495243613}),
    ],
)
def test_four_pages(spark, rounds, expected):
    got = ranks(spark, FOUR_PAGES, rounds)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-11)


@pytest.mark.parametrize(
    "links, rounds, expected",
    [
        ([("a", "b"), ("b", "c")], 0, {"a": 1.0, "b": 1.0}),
        ([("a", "b"), ("b", "c")], 1, {"b": 1.0, "c": 1.0}),
        ([("a", "b"), ("b", "c")], 2, {"c": 1.0}),
        ([("a", "b"), ("b", "c")], 3, {}),
        ([("s", "a"), ("a", "b"), ("a", "b"), ("b", "a"), ("b", "z")], 1, {"a": 1.425, "b": 1.0, "z": 0.575}),
        (
            [("s", "a"), ("a", "b"), ("a", "b"), ("b", "a"), ("b", "z")],
            10,
            {"a": 0.338731488349, "b": 0.450226415368, "z": 0.338731488349},
        ),
        ([("a", "a"), ("a", "b")], 10, {"a": 0.261011670553, "b": 0.261011670553}),
    ],
)
def test_edge_cases(spark, links, rounds, expected):
    got = ranks(spark, links, rounds)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-11)


def test_repeats_and_partitions_change_nothing(spark):
    edges = spark.createDataFrame(FOUR_PAGES * 3, "src string, dst string").repartition(5)
    got = {r["id"]: r["rank"] for r in P.pagerank(spark, edges, 10).collect()}
    assert got == pytest.approx(ranks(spark, FOUR_PAGES, 10))


def test_grouped_graphs_are_independent(spark):
    rows = [(1, s, d) for s, d in FOUR_PAGES] + [(2, "a", "b"), (2, "b", "c")]
    edges = spark.createDataFrame(rows, "g int, src string, dst string")
    got = {(r["g"], r["id"]): r["rank"] for r in P.pagerank(spark, edges, 2, by=["g"]).collect()}
    assert got[(1, "c")] == pytest.approx(1.7225)
    assert got[(2, "c")] == pytest.approx(1.0)
    assert (2, "b") not in got


def test_until_stable_reaches_fixed_point(spark):
    edges = spark.createDataFrame(FOUR_PAGES, "src string, dst string")
    result = P.pagerank_rounds(spark, edges, iterations=None, tolerance=1e-10, max_iterations=200)
    got = {r["id"]: r["rank"] for r in result.state.collect()}
    again = ranks(spark, FOUR_PAGES, result.rounds + 20)
    for k in got:
        assert got[k] == pytest.approx(again[k], rel=1e-8)


def test_total_rank_conserved_without_sinks_or_sources(spark):
    cycle = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")]
    got = ranks(spark, cycle, 10)
    assert sum(got.values()) == pytest.approx(3.0)


def test_steps_compose_to_one_round(spark):
    edges = spark.createDataFrame(FOUR_PAGES, "src string, dst string")
    one = P.rank_update(P.rank_contributions(edges, P.initial_ranks(edges)))
    assert {r["id"]: r["rank"] for r in one.collect()} == pytest.approx(ranks(spark, FOUR_PAGES, 1))


def test_adjacency_and_degrees(spark):
    edges = spark.createDataFrame(FOUR_PAGES + [("c", "d")], "src string, dst string")
    adj = {r["src"]: r["neighbors"] for r in P.adjacency(edges).collect()}
    assert adj == {"a": ["c"], "b": ["a"], "c": ["a", "d"], "d": ["a", "b"]}
    deg = {r["id"]: r["out_degree"] for r in P.out_degrees(edges).collect()}
    assert deg == {"a": 1, "b": 1, "c": 2, "d": 2}


def test_round_plan_has_no_python_udf(spark):
    edges = spark.createDataFrame(FOUR_PAGES, "src string, dst string")
    plan = P.pagerank(spark, edges, 2).select(F.col("rank") * 2)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_round_plans_stay_shallow(spark):
    """Each round starts from files, so the final plan does not grow with the round count."""
    edges = spark.createDataFrame(FOUR_PAGES, "src string, dst string")
    short = P.pagerank_rounds(spark, edges, 2).state
    long = P.pagerank_rounds(spark, edges, 12).state

    def depth(df):
        return df._jdf.queryExecution().optimizedPlan().treeString().count("\n")

    assert depth(long) == depth(short)
