"""Job behaviour that reference SQL cannot show: failures, audits, publishing, reruns."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_views
from graphloom.operators.compare import ComponentMismatch, audit_labels, check_audit
from graphloom.plans import crawl, ego, friends, generated, labels, link_files
from graphloom.plans.reference import reference_sql
from graphloom.sources.generators import generate_edges, rmat_edges


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_link_file_job_fails_on_short_lines(spark, root):
    audit = {r["file"]: r for r in link_files.link_file_audit(spark, root).collect()}
    unreadable = [f for f, r in audit.items() if not r["readable"]]
    assert unreadable, "the tables hold a file with short lines"
    with pytest.raises(Exception, match="fewer than two tokens"):
        link_files.pagerank_link_file(spark, root, files=unreadable)


def test_edge_file_job_fails_on_bad_lines(spark, root):
    audit = {r["file"]: r for r in ego.edge_file_audit(spark, root).collect()}
    bad = [f for f, r in audit.items() if not r["readable"]]
    assert bad
    with pytest.raises(Exception, match="unparsable edge line"):
        ego.components_edge_file(spark, root, files=bad)


def test_strict_verification_raises(spark, tmp_path):
    # made-up friendships 1-2-3 and two published runs: the first is right, the second has 3 by itself
    root, at = str(tmp_path), pd.Timestamp("2026-03-01")
    events = [(k, k, k + 1, "add", at.to_pydatetime()) for k in (1, 2)]
    spark.createDataFrame(events, "event_id long, src long, dst long, action string, event_time timestamp").write.parquet(
        f"{root}/friend_edges.parquet"
    )
    spark.createDataFrame([(1,), (4,)], "account_id long").write.parquet(f"{root}/accounts.parquet")
    runs = [(v, label, 1) for v, label in ((1, 1), (2, 1), (3, 1), (4, 4))]
    runs += [(v, label, 2) for v, label in ((1, 1), (2, 1), (3, 3), (4, 4))]
    spark.createDataFrame(runs, "vertex_id long, label long, run_id int").write.parquet(f"{root}/label_snapshots.parquet")
    labels.verify_components(spark, root, run=1, strict=True)
    assert labels.verify_components(spark, root, run=2).first()["n_mismatched"] == 1
    with pytest.raises(ComponentMismatch):
        labels.verify_components(spark, root, run=2, strict=True)


def test_audit_counts(spark):
    expected = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "id long, label long")
    result = spark.createDataFrame([(1, 1), (2, 2), (4, 4)], "id long, label long")
    row = audit_labels(expected, result).first().asDict()
    assert row == {"n_mismatched": 1, "n_missing": 1, "n_extra": 1, "n_result": 3, "n_expected": 3}
    with pytest.raises(ComponentMismatch):
        check_audit(audit_labels(expected, result))


def test_daily_labels(spark, tmp_path):
    # made-up accounts, friendships and one earlier labelling run
    at = pd.Timestamp("2026-03-01", tz="UTC")
    root, out = str(tmp_path), str(tmp_path / "labels")

    def write(events, accounts):
        rows = [(i, a, b, "add", at + pd.Timedelta(i, "h")) for i, (a, b) in enumerate(events)]
        pd.DataFrame(rows, columns=["event_id", "src", "dst", "action", "event_time"]).to_parquet(
            tmp_path / "friend_edges.parquet", coerce_timestamps="us"
        )
        pd.DataFrame({"account_id": accounts}).to_parquet(tmp_path / "accounts.parquet")

    pd.DataFrame({"vertex_id": [1, 2, 9], "label": [1, 2, 9], "run_id": [4, 4, 4]}).to_parquet(
        tmp_path / "label_snapshots.parquet"
    )

    def run():
        return sorted(tuple(r) for r in labels.publish_component_labels(spark, root, out).collect())

    def drift(r):
        return tuple(spark.read.parquet(f"{out}/drift/run_id={r}").first())

    write([(1, 2)], [1, 2, 3])
    first = run()
    assert first == [(1, 1, 5), (2, 1, 5), (3, 3, 5)]
    assert drift(5) == (1, 1, 1, 1)  # kept 1, changed 2, gained 3, lost 9
    assert run() == first
    write([(1, 2), (2, 3)], [1, 2, 3, 4])
    assert run() == [(1, 1, 6), (2, 1, 6), (3, 1, 6), (4, 4, 6)]
    os.remove(f"{out}/drift/run_id=6/_SUCCESS")  # as if the job had stopped while writing it
    assert len(run()) == 4
    assert drift(6) == (2, 1, 1, 0)
    assert {r["run_id"] for r in spark.read.parquet(f"{out}/runs").collect()} == {5, 6}


def test_unusable_lines_are_kept_apart(spark, root, tmp_path):
    for parse, table in ((link_files.parse_link_lines, "link_lines"), (ego.parse_edge_lines, "edge_lines")):
        bad = {r["line_id"] for r in parse(spark, root, str(tmp_path / table)).where("not valid").collect()}
        lines = {r["line_id"]: r["line"] for r in spark.read.parquet(f"{root}/{table}.parquet").collect()}
        kept = {r["line_id"]: r["line"] for r in spark.read.parquet(str(tmp_path / table)).collect()}
        assert kept == {k: lines[k] for k in bad}


def test_skipped_files_are_listed(spark, root, tmp_path):
    link_files.pagerank_link_file(spark, root, rounds=1, out=str(tmp_path))
    unreadable = {r["file"] for r in link_files.link_file_audit(spark, root).where("not readable").collect()}
    assert {r["file"] for r in spark.read.parquet(str(tmp_path / "skipped_files")).collect()} == unreadable


def test_join_trace_equals_the_expected_one(spark, root):
    rows = friends.expected_join_trace(spark, root).orderBy("round").collect()  # fails on a difference
    assert rows[-1]["n_changed"] == 0 and all(r["n_changed"] > 0 for r in rows[:-1])


def test_site_report(spark, tmp_path):
    # made-up links between three hosts; one URL has no host
    links = [("http://A.x/1", "http://a.x/2"), ("http://a.x/2", "http://b.x"), ("http://c.x?q", "http://b.x"), ("http://c.x?q", "none")]
    rows = pd.DataFrame(links, columns=["src_url", "dst_url"])
    rows["link_id"], rows["crawl_id"], rows["fetched_at"] = range(len(rows)), 1, pd.Timestamp("2026-01-01", tz="UTC")
    rows.to_parquet(tmp_path / "crawl_links.parquet", index=False, coerce_timestamps="us")
    crawl.crawl_rank_publish(spark, str(tmp_path))
    got = {r["host"]: tuple(r)[1:] for r in crawl.site_report(spark, str(tmp_path)).collect()}
    # after ten rounds only pages that a cycle reaches are ranked, and there is none
    assert got == {"a.x": (2, 2, 0, 0.0, None), "b.x": (1, 0, 2, 0.0, None), "c.x": (1, 1, 0, 0.0, None)}


def test_rank_report_lines(spark, root, tmp_path):
    out = str(tmp_path / "report")
    lines = crawl.rank_report(spark, root, out=out)
    ranks = {r["id"]: r["rank"] for r in crawl.crawl_pagerank(spark, root).collect()}
    written = [r["value"] for r in spark.read.text(out).collect()]
    assert len(written) == len(ranks)
    for line in written:
        ident, number = line.rsplit(" has rank: ", 1)
        assert number.endswith(".") and "E" not in number
        assert float(number[:-1]) == pytest.approx(ranks[ident], rel=1e-12)
    assert lines.count() == len(ranks)


def test_generated_graphs(spark):
    e = rmat_edges(spark, 4096, 4000, 42).cache()
    assert e.count() == 4000
    assert e.distinct().count() == 4000
    lo, hi = e.agg(F.least(F.min("src"), F.min("dst")), F.greatest(F.max("src"), F.max("dst"))).first()
    assert 2048 <= lo and hi < 4096
    again = rmat_edges(spark, 4096, 4000, 42)
    assert e.exceptAll(again).count() == 0


def test_generated_runs_are_exact_and_audited(spark):
    runs = spark.createDataFrame(
        [(1, 1000, 3000, 7), (2, 64, 900, 8)], "run_id int, n bigint, m bigint, seed bigint"
    )
    counts = {r["run_id"]: r["n"] for r in generate_edges(runs).groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 3000, 2: 900}
    # 32 ids per side leave exactly 1024 pairs; asking for more must fail
    too_many = spark.createDataFrame([(3, 64, 1025, 1)], "run_id int, n bigint, m bigint, seed bigint")
    with pytest.raises(ValueError):
        generate_edges(too_many)


def test_sweep_job_audits_every_run(spark, root):
    rows = generated.components_generated(spark, root, runs=[1, 2]).collect()
    assert {r["run_id"] for r in rows} == {1, 2}
    for r in rows:
        assert r["n_mismatched"] == 0
        assert r["n_edges"] > 0 and r["n_vertices"] <= 2 * r["n_edges"]


def test_approximations_within_bounds(spark, root):
    links = spark.read.parquet(f"{root}/crawl_links.parquet")
    urls = links.select(F.explode(F.array("src_url", "dst_url")).alias("u")).where(
        F.col("u").isNotNull() & (F.col("u") != "")
    )
    exact = urls.distinct().count()
    est = crawl.approx_distinct_pages(spark, root).first()["n_pages_est"]
    assert abs(est - exact) <= 0.02 * exact
    usable = links.where(F.col("dst_url").isNotNull() & (F.col("dst_url") != ""))
    n = usable.select("link_id").distinct().count()
    c = {r["dst_url"]: r["c"] for r in usable.groupBy("dst_url").agg(F.countDistinct("link_id").alias("c")).collect()}
    got = {r["id"]: r["est_links"] for r in crawl.approx_top_linked(spark, root).collect()}
    assert all(u in got for u, v in c.items() if v >= 0.001 * n)
    assert all(c[u] >= 0.0009 * n and abs(got[u] - c[u]) <= 0.0001 * n for u in got)
    deg = crawl.out_degrees(spark, root).collect()
    values = sorted(r["out_degree"] for r in deg)
    for r in crawl.approx_degree_quantiles(spark, root).collect():
        below = sum(v < r["out_degree"] for v in values)
        at_most = sum(v <= r["out_degree"] for v in values)
        assert below <= (r["q"] + 0.001) * len(values)
        assert at_most >= (r["q"] - 0.001) * len(values)


def test_crawl_link_churn_skips_gaps_in_crawl_ids(spark, tmp_path):
    # made-up crawl rows: crawls 3, 4 and 7 (5 and 6 missing), a repeated
    # link, an unusable empty target and a crawl whose only row is unusable
    rows = pd.DataFrame(
        [
            (1, 3, "a", "b"),
            (2, 3, "a", "c"),
            (3, 3, "a", "b"),
            (4, 4, "a", "b"),
            (5, 4, "b", "c"),
            (6, 4, "b", ""),
            (7, 7, "b", "c"),
            (8, 7, "c", "a"),
            (9, 9, "c", None),
        ],
        columns=["link_id", "crawl_id", "src_url", "dst_url"],
    )
    rows["fetched_at"] = pd.Timestamp("2026-01-01", tz="UTC")
    rows.to_parquet(tmp_path / "crawl_links.parquet", index=False)
    got = sorted(tuple(r) for r in crawl.crawl_link_churn(spark, str(tmp_path)).collect())
    assert got == [(3, 2, 2, 0), (4, 2, 1, 1), (7, 2, 1, 1)]
    expected = duckdb_views(str(tmp_path)).execute(reference_sql("crawl_link_churn")).fetchall()
    assert diff(got, expected) is None


def test_degree_profile_of_generated_graphs(spark, tmp_path):
    runs = spark.createDataFrame(
        [(1, 512, 3000, "joins", 1, 5), (2, 64, 40, "messages", 1, 6)],
        "run_id int, requested_vertices long, requested_edges long, method string, executors int, seed long",
    )
    runs.write.parquet(str(tmp_path / "sweep_runs.parquet"))
    got = {(r["run_id"], r["model"]): r for r in generated.generated_graph_profile(spark, str(tmp_path)).collect()}
    assert len(got) == 4
    for model in ("rmat", "uniform"):
        spec = runs.selectExpr("run_id", "requested_vertices n", "requested_edges m", "seed")
        edges = generate_edges(spec, model).collect()
        for run in (1, 2):
            degrees = Counter(v for e in edges if e["run_id"] == run for v in (e["src"], e["dst"]))
            highest = sorted(degrees.values(), reverse=True)
            row = got[run, model]
            assert (row["n_vertices"], row["max_degree"]) == (len(highest), highest[0])
            top = sum(highest[: max(1, -(-len(highest) // 100))])
            assert row["top1_share"] == top / sum(highest)
