"""PageRank in blocks of pages, against a plain loop over made-up links between sites."""

import random

import pytest

from graphloom import state
from graphloom.operators import pagerank_blocks


def _site_links():
    draw = random.Random(5)
    pages = [f"https://site{s:02d}.example/{p}" for s in range(20) for p in range(30)]
    links = []
    for i, page in enumerate(pages[:-5]):  # the last pages link nowhere
        site = i // 30 * 30
        links += [(page, pages[site + draw.randrange(30)]) for _ in range(6)]
        links.append((page, pages[0] if i % 3 else draw.choice(pages)))
    links += [(pages[7], page) for page in pages]  # one page links to all others
    return links + links[:50]  # repeated links count once


def _plain(links, tolerance, most=200):
    links = sorted(set(links))
    degree = {}
    for source, _ in links:
        degree[source] = degree.get(source, 0) + 1
    ranks, rounds = dict.fromkeys(degree, 1.0), 0
    while True:
        rounds += 1
        sums = {}
        for source, target in links:
            if source in ranks:
                sums[target] = sums.get(target, 0.0) + ranks[source] / degree[source]
        new = {page: 0.15 + 0.85 * total for page, total in sums.items()}
        stable = new.keys() == ranks.keys() and all(abs(new[p] - ranks[p]) <= tolerance * new[p] for p in new)
        ranks = new
        if stable or rounds == most:
            return ranks, rounds


def test_same_ranks_and_rounds_as_a_plain_loop(spark):
    links = _site_links()
    edges = spark.createDataFrame(links, "src string, dst string")
    result = pagerank_blocks.stable_pagerank(spark, edges, 1e-3, job="blocks-test", min_blocks=7)
    ranks, rounds = _plain(links, 1e-3)
    assert result.rounds == rounds
    assert {r["id"]: r["rank"] for r in result.state.collect()} == pytest.approx(ranks, rel=1e-9)


def test_pages_without_incoming_ranks_vanish(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "src string, dst string")
    for most, left in ((2, {"c", "d"}), (5, set())):
        result = pagerank_blocks.stable_pagerank(spark, edges, 1e-8, max_iterations=most, job="blocks-chain", min_blocks=3)
        assert {r["id"] for r in result.state.collect()} == left


def test_a_round_sends_fewer_numbers_than_links_between_blocks(spark):
    """A page with many links from a block, or to it, costs one number a round."""
    links = set(_site_links())
    edges = spark.createDataFrame(sorted(links), "src string, dst string")
    rows = pagerank_blocks.page_blocks(edges, 7).collect()
    numbers = sum(int(pagerank_blocks._ints(r["far_sizes"]).reshape(-1, 2)[:, 1].sum()) for r in rows)
    inside = sum(len(pagerank_blocks._ints(r["near_to"])) for r in rows)
    assert len(rows) == 7
    assert 0 < numbers < (len(links) - inside) / 3


def test_stopped_run_resumes_from_its_last_round(spark, tmp_path, monkeypatch):
    links = _site_links()
    spark.createDataFrame(links, "src string, dst string").write.parquet(str(tmp_path / "links"))
    write = state.RoundStore.write_round

    def stop_at_four(store, k, *rest):
        if k == 4:
            raise KeyboardInterrupt
        return write(store, k, *rest)

    def run():
        edges = spark.read.parquet(str(tmp_path / "links"))
        return pagerank_blocks.stable_pagerank(spark, edges, 1e-8, max_iterations=6, job="blocks-resume", min_blocks=3)

    monkeypatch.setattr(state.RoundStore, "write_round", stop_at_four)
    with pytest.raises(KeyboardInterrupt):
        run()
    monkeypatch.setattr(state.RoundStore, "write_round", write)
    result = run()
    assert (result.resumed_from, result.rounds) == (3, 6)
    assert {r["id"]: r["rank"] for r in result.state.collect()} == pytest.approx(_plain(links, 1e-8, 6)[0], rel=1e-9)
