"""Links between small random vectors, compared with all pairs."""

import math

import numpy as np
import pytest

from graphloom.llm.vector_links import join_intervals, link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, place int, block string"


def naive(rows, cosine=0.93):
    """Number of links of each row and the smallest id it reaches."""
    def unit(v, label):
        if label is None or v is None or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float))

    units = [unit(v, label) for _, v, label in rows]
    near = [[j for j in range(len(rows)) if j != i and rows[i][2] == rows[j][2] and units[i] is not None
             and units[j] is not None and len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine]
            for i in range(len(rows))]
    low = [r[0] for r in rows]
    while True:
        new = [min([low[i], *(low[j] for j in near[i])]) for i in range(len(rows))]
        if new == low:
            return sorted((r[0], len(n), c) for r, n, c in zip(rows, near, low))
        low = new


def made_up_vectors(seed, n=260, size=12):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((9, size))
    rows = []
    for k in range(n):
        v = centres[k % 9] + rng.standard_normal(size) * rng.choice([0.0, 0.1, 0.25, 0.5])
        rows.append((1000 - k, (v * rng.choice([1, 3])).tolist(), int(rng.integers(0, 2))))
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * size, [nan] * size, [1.0, None] * (size // 2), [inf] + [1.0] * (size - 1), [1.0, 2.0], [2.0, 4.0]]
    rows += [(2000 + k, v, 0) for k, v in enumerate(odd)]
    return rows + [(3000, rows[0][1], None), (3001, rows[1][1], rows[1][2]), (3001, rows[1][1], rows[1][2]), (3002, [1e30, 1e30], 1), (3003, [1e-30, 1e-30], 1)]


# small blocks and few dimensions make Spark split the intervals several times
@pytest.mark.parametrize("how", [{}, {"block_rows": 7, "dims": 3, "sample_rows": 20}])
def test_links_match_all_pairs(spark, how):
    rows = made_up_vectors(3)
    frame = spark.createDataFrame([(*r, 1, "b") for r in rows], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in link_vectors(frame, **how).collect()) == naive(rows)


def test_intervals_are_split_without_losing_links():
    rng = np.random.default_rng(1)
    units = np.repeat(rng.standard_normal((300, 6)), 6, axis=0) + 0.05 * rng.standard_normal((1800, 6))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    units = units[np.lexsort(np.floor(units[:, :3] / 0.37).T[::-1])]
    near = units @ units.T >= 0.93
    np.fill_diagonal(near, False)
    rows, ones = np.arange(len(units)), np.ones(len(units), np.int64)
    links, low = join_intervals(rows, rows, units, units[:, :3], ones, 0.93)
    assert (links == near.sum(axis=1)).all()
    i, j = np.nonzero(near)
    assert (low[i] == low[j]).all() and (low <= rows).all()
    a, b = rows[:700], rows[700:]
    across = join_intervals(a, b, units, units[:, :3], ones, 0.93)[0]
    assert (across[a] == near[:700, 700:].sum(axis=1)).all() and (across[b] == near[:700, 700:].sum(axis=0)).all()


def test_empty_and_unusable_tables(spark):
    frame = spark.createDataFrame([(1, None, 1, 1, "b"), (None, [0.0], None, 1, "b")], SCHEMA)
    assert link_vectors(frame.limit(0)).count() == 0
    assert {tuple(r) for r in link_vectors(frame).collect()} == {(1, 0, 1), (None, 0, None)}
