"""Message passing over a base of values and a log of changes."""

import random

import pytest
from pyspark.sql import functions as F

from graphloom import state
from graphloom.operators import messages
from graphloom.operators.components import connected_components


@pytest.mark.parametrize("seed", range(2))
def test_values_after_many_supersteps(spark, seed):
    """A chain takes a step for each vertex, so the log is folded and grows again."""
    rng = random.Random(seed)
    edges = [(k, k + 1) for k in range(14)] + [(100, rng.randrange(101, 130)) for _ in range(40)]
    edges += [(rng.randrange(200, 230), rng.randrange(200, 230)) for _ in range(15)]
    frame = spark.createDataFrame([(g, a, b) for g in (1, 2) for a, b in edges if g == 1 or a < 210], "g int, src long, dst long")
    ids = frame.select("g", F.explode(F.array("src", "dst")).alias("id")).distinct().unionByName(
        spark.createDataFrame([(1, 999), (3, 999)], "g int, id long")
    )
    vertices = ids.withColumn("label", F.col("id"))
    result = messages.components_by_messages_rounds(spark, vertices, frame, by=["g"], keep_rounds="all")
    assert result.rounds == 15 and result.trace[-1]["n_active"] == 0
    assert {t["n_vertices"] for t in result.trace} == {vertices.count()}
    assert len({t["base"] for t in result.trace if t["base"] is not None}) > 1
    expected = connected_components(spark, frame, ids, by=["g"])
    assert sorted(map(tuple, result.state.collect())) == sorted(map(tuple, expected.collect()))


def test_later_supersteps_do_not_shuffle_all_vertices(spark, monkeypatch, tmp_path):
    """In the plan of a late superstep, the only reads below an exchange are of the log."""
    path = str(tmp_path / "edges")
    spark.range(3000).select(F.col("id").alias("src"), (F.col("id") - F.col("id") % 50).alias("dst")).write.parquet(path)
    chain = spark.range(3000, 3010).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    edges = spark.read.parquet(path).unionByName(chain)
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    plans, write = {}, state.RoundStore.write_round

    def record(store, k, df, metrics):
        plans[k] = df._jdf.queryExecution().executedPlan().toString()
        return write(store, k, df, metrics)

    monkeypatch.setattr(state.RoundStore, "write_round", record)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        result = messages.components_by_messages_rounds(spark, ids.withColumn("label", F.col("id")), edges)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    bases = [t["base"] for t in result.trace if t["base"] is not None]
    assert result.rounds > 8 and bases[-1] < 6
    lines = plans[result.rounds - 1].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in lines]
    cached = [i for i, line in enumerate(lines) if "InMemoryTableScan" in line]
    assert cached
    for i in cached:
        # walk up from each cached table to the join that uses it: no exchange on the way
        at = depth[i]
        for j in range(i - 1, -1, -1):
            if depth[j] < at:
                at = depth[j]
                assert "Exchange" not in lines[j], "\n".join(lines[j : i + 1])
                if "Join" in lines[j]:
                    break
