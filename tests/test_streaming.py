"""Streaming jobs over many micro-batches and a restart agree with the batch answers."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_views
from graphloom.plans import crawl
from graphloom.plans.reference import reference_sql
from graphloom.streaming import links as link_streams
from graphloom.streaming.common import UpsertTable


def _split(src_root, table, folder, parts, order_by):
    """Write ``table`` as ``parts`` files of consecutive rows, sorted by ``order_by``."""
    df = pd.read_parquet(f"{src_root}/{table}.parquet").sort_values(order_by).reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    size = -(-len(df) // parts)
    for i in range(parts):
        df.iloc[i * size : (i + 1) * size].to_parquet(f"{folder}/part-{i:03d}.parquet", index=False)
    return df


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _stream_root(tmp, name):
    """A table folder whose ``<name>.parquet`` is itself a folder of part files."""
    return tmp, f"{tmp}/{name}.parquet"


def test_link_counts_over_batches(spark, source, tmp_path):
    root, folder = _stream_root(str(tmp_path), "crawl_links")
    _split(source, "crawl_links", folder, 5, ["crawl_id", "link_id"])
    got = link_streams.stream_link_counts(spark, root, out=str(tmp_path / "counts"), max_files_per_trigger=1)
    con = duckdb_views(source)
    assert diff(got.collect(), con.execute(reference_sql("stream_link_counts")).fetchall()) is None
    # the batch jobs read the same folder layout
    assert crawl.distinct_links(spark, root).count() == crawl.distinct_links(spark, source).count()


def test_upsert_table_folds_and_takes_replays(spark, tmp_path):
    kept = UpsertTable(str(tmp_path / "kept"), ["k"], {"v": F.max("v")}, fold_every=3)
    want = {}
    for batch_id in range(8):
        rows = [(k % 4, batch_id * k) for k in range(batch_id, batch_id + 3)]
        for k, v in rows:
            want[k] = max(v, want.get(k, v))
        for _ in range(2):  # every batch arrives twice
            kept.upsert(spark.createDataFrame(rows, "k int, v int"), batch_id)
        assert {r["k"]: r["v"] for r in kept.read(spark).collect()} == want
    assert sorted(os.listdir(tmp_path / "kept" / "base")) == ["batch_id=5"]
