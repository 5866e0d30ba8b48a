"""Loop state: runs at the same time, stopped runs, and what a run is resumed for."""

import json
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from graphloom import claims, state
from graphloom.files import write_small
from graphloom.operators import messages, pagerank
from graphloom.plans import ego, link_files


def test_half_written_round_is_ignored(spark):
    store = state.RoundStore(spark, "half-written", str(random.random()))
    for k in (0, 1):
        spark.range(4).write.parquet(store.round_path(k))
    os.rename(f"{store.round_path(1)}/_SUCCESS", f"{store.round_path(1)}/_gone")
    assert store._committed_rounds() == [0]
    store.claim.release()


def test_two_runs_at_once_both_succeed(spark, tmp_path):
    path = str(tmp_path / "links")
    links = spark.range(400).select((F.col("id") % 40).alias("src"), (F.col("id") * 7 % 41).alias("dst"))
    links.write.parquet(path)
    runs = state.run_concurrently(*[lambda: pagerank.pagerank(spark, spark.read.parquet(path), 6, job="at-once")] * 3)
    expected = pagerank.pagerank(spark, links, 6).orderBy("id").collect()
    for found in runs:
        assert [r["id"] for r in found.orderBy("id").collect()] == [r["id"] for r in expected]
        assert [r["rank"] for r in found.orderBy("id").collect()] == pytest.approx([r["rank"] for r in expected])


def test_a_claim_goes_to_one_run_until_it_is_free(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "claims")
    first = claims.take(spark, folder)
    assert claims.take(spark, folder) is None
    first.release()
    second = claims.take(spark, folder)
    assert second.turn == first.turn + 1
    second.check()
    with pytest.raises(claims.ClaimLost):
        first.check()
    # an owner elsewhere counts as alive until it has not renewed its claim for long
    write_small(spark, f"{folder}/7", json.dumps({"host": "elsewhere", "pid": 1, "token": "x"}))
    assert claims.take(spark, folder) is None
    monkeypatch.setattr(claims, "STALE", -1)
    assert claims.take(spark, folder).turn == 8
    second.release()


STOPPED = """
import os
from pyspark.sql import SparkSession
from graphloom import state
from graphloom.plans import ego, link_files

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", {checkpoints!r}).getOrCreate())
write = state.RoundStore.write_round

def stop_at_two(store, k, df, metrics):
    if k == 2:
        os._exit(3)
    return write(store, k, df, metrics)

state.RoundStore.write_round = stop_at_two
{job}(spark, {root!r}, out={out!r})
"""


@pytest.mark.parametrize("job", [link_files.pagerank_link_file, ego.components_edge_file])
def test_a_killed_job_is_resumed_by_another_process(spark, data_dir, tmp_path, monkeypatch, job):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    name = f"{job.__module__.rsplit('.', 1)[1]}.{job.__name__}"
    code = STOPPED.format(checkpoints=state.checkpoint_base(spark), job=name, root=root, out=out)
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, timeout=300).returncode == 3
    written, write = [], state.RoundStore.write_round

    def record(store, k, df, metrics):
        written.append(k)
        return write(store, k, df, metrics)

    monkeypatch.setattr(state.RoundStore, "write_round", record)
    found = job(spark, root, out=out)
    assert written[0] == 2
    again = job(spark, root, out=str(tmp_path / "again"))
    assert found.count() == again.count() and found.select("id").exceptAll(again.select("id")).isEmpty()


def test_tables_written_on_the_way_count_as_their_source(spark, tmp_path):
    path = str(tmp_path / "links")
    spark.range(9).write.parquet(path)
    kept = spark.read.parquet(path).where("id > 3")
    keys = {state.plan_key(state.materialize(spark, kept, "traced", "links").select("id")) for _ in range(2)}
    assert len(keys) == 1
    spark.range(8).write.mode("overwrite").parquet(path)
    again = spark.read.parquet(path).where("id > 3")
    assert state.plan_key(state.materialize(spark, again, "traced", "links").select("id")) not in keys
    numbered = again.withColumn("n", F.monotonically_increasing_id())  # may differ each time
    assert len({state.plan_key(state.materialize(spark, numbered, "traced", "n")) for _ in range(2)}) == 2


def test_functions_of_a_propagation_tell_its_rounds_apart(spark, tmp_path, monkeypatch):
    """A run stopped with one rule is not resumed by a run with another."""
    path = str(tmp_path / "edges")
    spark.createDataFrame([(k, k + 1) for k in range(8)], "src long, dst long").coalesce(1).write.parquet(path)
    edges = spark.read.parquet(path)
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().select("id", F.col("id").alias("label"))

    def spread(most):
        def send(mine, other):
            return F.when((mine < other) & (other < most), mine)

        return messages.propagate(spark, ids, edges, send, None, F.min, F.least, job="rules")

    write = state.RoundStore.write_round

    def stop(store, k, df, metrics):
        if k == 3:
            raise KeyboardInterrupt
        return write(store, k, df, metrics)

    with monkeypatch.context() as patched:
        patched.setattr(state.RoundStore, "write_round", stop)
        with pytest.raises(KeyboardInterrupt):
            spread(100)
    assert spread(5).resumed_from is None
    assert spread(100).resumed_from == 2
