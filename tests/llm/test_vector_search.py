import numpy as np

from graphloom.llm.vector_search import search


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 32))
    points = (centres[rng.integers(0, 20, 3000)] + 0.6 * rng.normal(size=(3000, 32))).astype(np.float32)
    points[7] = points[8]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(points.tolist())], "vec_id long, embedding array<float>")
    rows = search(frame, frame.where("vec_id % 50 = 0"), shard_rows=700, block_rows=25).collect()
    exact, hits = points.astype(float), 0
    for query in range(0, 3000, 50):
        gaps = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        gaps[query] = np.inf
        best = np.lexsort((np.arange(3000), gaps))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], gaps[[v for _, v, _ in own]], rtol=1e-12)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 600


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, search(frame, frame).collect()))
    assert found[:2] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert {r[0] for r in found} == {0, 1, 2} and len(found) == 6
    assert search(frame.limit(0), frame).count() == 0


def test_repeated_ids_give_different_neighbours(spark):
    rows = [(k, [1.0, float(k)]) for k in range(30)]
    frame = spark.createDataFrame([*rows, *rows, (0, [1.0, 29.5])], "vec_id long, embedding array<double>")
    found = sorted(map(tuple, search(frame, frame.where("vec_id = 0"), k=4).collect()))
    assert found == [(0, 1, 29, 0.5), (0, 2, 1, 1.0), (0, 3, 28, 1.5), (0, 4, 2, 2.0)]
