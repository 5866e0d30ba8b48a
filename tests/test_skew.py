"""A sender holding most of the edges is salted over all partitions, and the
results stay those of the plain round rules."""

from collections import Counter

from graphloom.operators import components as C
from graphloom.operators import graph as G
from graphloom.operators import messages as M
from graphloom.operators import pagerank as P
from graphloom.operators.skew import hot_senders, salt_count


def _hub_links():
    # made-up graph: page 0 links to 200 pages, a few pages link back and
    # on, and two small groups (400-401 both ways, 500 -> 501) stand apart
    links = [(0, i) for i in range(1, 201)]
    links += [(i, 0) for i in range(1, 6)] + [(7, 8), (8, 7), (9, 300), (2, 3)]
    links += [(400, 401), (401, 400), (500, 501)]
    return links


def _pagerank(links, rounds, d=0.85):
    links = sorted(set(links))
    out = {}
    for s, t in links:
        out.setdefault(s, []).append(t)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        sums = {}
        for s, r in ranks.items():
            for t in out.get(s, []):
                sums[t] = sums.get(t, 0.0) + r / len(out[s])
        ranks = {t: (1 - d) + d * v for t, v in sums.items()}
    return ranks


def test_hub_is_hot(spark):
    edges = spark.createDataFrame(_hub_links(), "src long, dst long")
    hot = hot_senders(edges, [], "src", salt_count(spark))
    assert hot is not None and [r["src"] for r in hot.collect()] == [0]
    ring = spark.createDataFrame([(i, (i + 1) % 16) for i in range(16)], "src long, dst long")
    assert hot_senders(ring, [], "src", salt_count(spark)) is None


def test_pagerank_with_hot_source(spark):
    links = _hub_links()
    edges = spark.createDataFrame(links, "src long, dst long")
    got = {r["id"]: r["rank"] for r in P.pagerank(spark, edges, 10, job="skew-test").collect()}
    want = _pagerank(links, 10)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_join_method_with_hot_vertex(spark):
    links = _hub_links()
    edges = spark.createDataFrame(links, "src long, dst long")
    ids = sorted({v for e in links for v in e})
    vertices = spark.createDataFrame([(v, v) for v in ids], "id long, label long")
    got = {r["id"]: r["label"] for r in C.components_by_join(spark, vertices, edges, job="skew-join").collect()}
    want = {v: 400 if v in (400, 401) else 500 if v in (500, 501) else 0 for v in ids}
    assert got == want


def test_message_passing_with_hot_vertex(spark):
    links = _hub_links()
    edges = spark.createDataFrame(links, "src long, dst long")
    ids = sorted({v for e in links for v in e})
    # seeds: every vertex its own id, except the hub's far member 300 seeded lowest
    seeds = spark.createDataFrame([(v, -1 if v == 300 else v) for v in ids], "id long, label long")
    got = {r["id"]: r["label"] for r in M.components_by_messages(spark, seeds, edges, job="skew-messages").collect()}
    want = {v: 400 if v in (400, 401) else 500 if v in (500, 501) else -1 for v in ids}
    assert got == want
    # the reversed graph makes the hub a hot receiver instead
    reversed_edges = edges.select(edges["dst"].alias("src"), edges["src"].alias("dst"))
    got = {r["id"]: r["label"] for r in M.components_by_messages(spark, seeds, reversed_edges, job="skew-messages-rev").collect()}
    assert got == want


def test_single_steps_with_hot_vertex(spark):
    links = _hub_links()
    edges = spark.createDataFrame([*links, (0, 1)], "src long, dst long")
    # member 300 has no label: its link is dropped
    ids = sorted({v for e in links for v in e} - {300})
    vertices = spark.createDataFrame([(v, v * 10) for v in ids], "id long, label long")
    got = sorted(tuple(r) for r in G.triplets(vertices, edges).collect())
    assert got == sorted((s, t, s * 10, t * 10) for s, t in [*links, (0, 1)] if t != 300)
    degree = Counter(s for s, _ in set(links))
    ranks = spark.createDataFrame([(v, 2.0) for v in ids if v != 500], "id long, rank double")
    got = sorted(tuple(r) for r in P.rank_contributions(edges, ranks).collect())
    assert got == sorted((s, t, 2.0 / degree[s]) for s, t in set(links) if s != 500)
