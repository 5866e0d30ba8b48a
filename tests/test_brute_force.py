"""Jobs without reference SQL, checked against plain-Python versions over the same tables."""

import os

import pandas as pd
import pytest

from graphloom.plans import crawl, friends


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def _events(root):
    ev = pd.read_parquet(f"{root}/friend_edges.parquet").drop_duplicates()
    ev["a"] = ev[["src", "dst"]].min(axis=1)
    ev["b"] = ev[["src", "dst"]].max(axis=1)
    ev["t"] = pd.to_datetime(ev["event_time"], utc=True)
    return ev.sort_values(["t", "event_id"])


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    sizes = {}
    for x in list(parent):
        sizes[find(x)] = sizes.get(find(x), 0) + 1
    return len(parent), len(sizes), max(sizes.values(), default=0)


def test_daily_component_counts(spark, root):
    ev = _events(root)
    days = pd.date_range(ev["t"].dt.floor("D").min(), ev["t"].dt.floor("D").max(), freq="D")
    expected = {}
    for day in days:
        last = ev[ev["t"] < day + pd.Timedelta(days=1)].groupby(["a", "b"]).tail(1)
        cur = last[last["action"] == "add"]
        n_vertices, n_components, largest = _components(zip(cur["a"], cur["b"]))
        expected[day.date()] = (n_vertices, len(cur), n_components, largest)
    got = {
        r["day"]: (r["n_vertices"], r["n_pairs"], r["n_components"], r["largest"])
        for r in friends.daily_component_counts(spark, root).collect()
    }
    assert got == expected


def test_join_round_trace(spark, root):
    ev = _events(root)
    last = ev.groupby(["a", "b"]).tail(1)
    cur = last[last["action"] == "add"]
    neighbours = {}
    for a, b in zip(cur["a"], cur["b"]):
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    held = {v: v for v in pd.read_parquet(f"{root}/accounts.parquet")["account_id"]}
    expected, rnd = [], 0
    while True:
        rnd += 1
        new = {}
        for v, label in held.items():
            offers = [held[w] for w in neighbours.get(v, []) if w in held]
            if offers:
                new[v] = min(label, min(offers))
        changed = sum(1 for v in new if new[v] != held[v])
        expected.append((rnd, len(new), changed))
        held = new
        if changed == 0:
            break
    got = [
        (r["round"], r["n_vertices"], r["n_changed"])
        for r in friends.join_round_trace(spark, root).orderBy("round").collect()
    ]
    assert got == expected


def test_pagerank_until_stable(spark, root):
    links = pd.read_parquet(f"{root}/crawl_links.parquet", columns=["src_url", "dst_url"])
    links = links[links["dst_url"].notna() & (links["dst_url"] != "")].drop_duplicates()
    deg = links.groupby("src_url").size()
    ranks = {u: 1.0 for u in deg.index}
    rounds = 0
    while True:
        rounds += 1
        sums = {}
        for s, d in zip(links["src_url"], links["dst_url"]):
            if s in ranks:
                sums[d] = sums.get(d, 0.0) + ranks[s] / deg[s]
        new = {v: 0.15 + 0.85 * x for v, x in sums.items()}
        stable = new.keys() == ranks.keys() and all(abs(new[v] - ranks[v]) <= 1e-8 * new[v] for v in new)
        ranks = new
        if stable or rounds >= 200:
            break
    got = crawl.pagerank_until_stable(spark, root).collect()
    assert {r["rounds"] for r in got} == {rounds}
    assert {r["id"]: r["rank"] for r in got} == pytest.approx(ranks, rel=1e-6)
