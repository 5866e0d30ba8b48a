"""Component labels with a proof: the proof holds, and an audit finds planted faults."""

import os

import pytest

from graphloom.operators import components, proof
from graphloom.operators.compare import ComponentMismatch
from graphloom.plans import friends

# a chain with a shortcut, a triangle, a self-loop and two vertices alone
EDGES = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 2), (5, 2), (7, 8), (8, 9), (9, 7), (11, 11)]
RIGHT = [
    (1, 1, None, 0), (2, 1, 1, 1), (3, 1, 2, 2), (4, 1, 3, 3), (5, 1, 2, 2),
    (7, 7, None, 0), (8, 7, 7, 1), (9, 7, 7, 1), (11, 11, None, 0), (12, 12, None, 0), (13, 13, None, 0),
]
SCHEMA = "id long, label long, parent long, depth int"


@pytest.fixture(scope="module")
def graph(spark):
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 7, 8, 9, 11, 12, 13)], "id long")
    return ids, spark.createDataFrame(EDGES, "src long, dst long")


def test_forest_proves_the_labels(spark, graph):
    ids, edges = graph
    forest = proof.spanning_forest(spark, components.connected_components(spark, edges, ids), edges)
    rows = {r["id"]: r for r in forest.collect()}
    assert {k: (r["label"], r["depth"]) for k, r in rows.items()} == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 2), 7: (7, 0), 8: (7, 1), 9: (7, 1),
        11: (11, 0), 12: (12, 0), 13: (13, 0),
    }
    proof.check_proof(forest, ids, edges)


@pytest.mark.parametrize(
    ("fault", "changed"),
    [
        ("n_missing", {12: []}),
        ("n_extra", {99: [(99, 99, None, 0)]}),
        ("n_repeated", {12: [(12, 12, None, 0)] * 2}),
        ("n_split", {5: [(5, 5, None, 0)]}),  # one component in two
        ("n_bad_step", {13: [(13, 12, 12, 1)]}),  # two components in one
        ("n_bad_step", {7: [(7, 1, 5, 3)], 8: [(8, 1, 7, 4)], 9: [(9, 1, 7, 4)]}),
        ("n_bad_root", {7: [(7, 8, 8, 1)], 8: [(8, 8, None, 0)], 9: [(9, 8, 8, 1)]}),  # not the smallest id
        ("n_bad_step", {8: [(8, 7, 9, 2)], 9: [(9, 7, 8, 2)]}),  # a circle of parents
        ("n_bad_step", {4: [(4, 1, 1, 1)]}),  # a parent that is no neighbour
        ("n_bad_step", {4: [(4, 1, 99, 3)]}),
        ("n_bad_root", {12: [(12, None, None, 0)]}),
        ("n_bad_step", {4: [(4, 1, 3, None)]}),
    ],
)
def test_audit_finds_planted_faults(spark, graph, fault, changed):
    rows = [r for r in RIGHT if r[0] not in changed] + [r for new in changed.values() for r in new]
    table = spark.createDataFrame(rows, SCHEMA)
    assert proof.proof_faults(table, *graph).first()[fault] > 0
    with pytest.raises(ComponentMismatch):
        proof.check_proof(table, *graph)


def test_right_table_has_no_faults(spark, graph):
    assert set(proof.proof_faults(spark.createDataFrame(RIGHT, SCHEMA), *graph).first()) == {0}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_published_proof_has_the_labels_of_the_components(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    found = friends.component_proof(spark, root)
    assert found.columns == ["id", "label", "parent", "depth"]
    expected = friends.connected_components(spark, root)
    assert {(r["id"], r["label"]) for r in found.collect()} == {(r["id"], r["label"]) for r in expected.collect()}
