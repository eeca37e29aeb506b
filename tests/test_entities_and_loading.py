"""Schedules, sketches, text dumps, unusual ids, skewed joins and long loops on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vpgraph.functions.columns import keep_larger, send_if_longer
from vpgraph.operators import pregel, sketches
from vpgraph.operators.components import connected_components
from vpgraph.operators.edges import node_set
from vpgraph.operators.spread import spread_join
from vpgraph.plans import reports
from vpgraph.session import bucketed, work_dir
from vpgraph.sources import vp_store

EDGES = "pred string, sub long, obj long"


def test_estimates_follow_batches_without_their_rows(spark):
    path = work_dir(spark, "sketch-test")
    batch = lambda low, high: spark.range(low, high).select(F.lit("p").alias("pred"), F.col("id").alias("sub"), (F.col("id") % 100).alias("obj"))
    nulls = spark.createDataFrame([("none", None, 1)], EDGES)
    sketches.add_batch(batch(0, 20_000).unionByName(nulls), path, 0)
    for _ in range(2):  # a batch that is added again replaces itself
        found = {r["pred"]: r for r in sketches.add_batch(batch(10_000, 50_000), path, 1).collect()}
        assert found["p"]["edges_est"] == pytest.approx(50_000, rel=0.03) and found["p"]["nodes_est"] == pytest.approx(50_000, rel=0.03)
        assert found["p"]["store_nodes_est"] == found["p"]["nodes_est"]
        assert (found["none"]["edges_est"], found["none"]["nodes_est"]) == (0, 0)
    with pytest.raises(ValueError):
        sketches.add_batch(nulls, path, 5)


def test_ids_that_are_no_plain_folder_names(spark):
    ids = ["_a", ".b", "c/d:e", "50%", "x=1", "f g+h", "é*"]
    root = work_dir(spark, "odd-ids")
    triples = spark.createDataFrame([(p, i, i + 1) for i, p in enumerate(ids)], EDGES)
    vp_store.build_vp_store(triples, spark.createDataFrame([("_empty",), ("_a",)], "pred string"), root)
    assert {tuple(r) for r in vp_store.vp_catalogue(spark, root).collect()} == {(p, True) for p in ids} | {("_empty", False)}
    assert {tuple(r) for r in vp_store.read_vp_all(spark, root).collect()} == {tuple(r) for r in triples.collect()}
    assert vp_store.read_vp(spark, root, "_a").count() == 1
    report = {r["pred"]: (r["edges"], r["status"]) for r in reports.store_report(spark, root).collect()}
    assert report == {p: (1, "OK") for p in ids} | {"_empty": (0, "EMPTY")}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joins_with_a_common_key(spark, how):
    rows = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)], "k long, v long")
    lookup = spark.createDataFrame([(i, i * 2) for i in range(0, 2500)], "k long, x long")
    key = lambda df: sorted(map(str, df.select("k", "v", "x").collect()))
    assert key(spread_join(rows, lookup, ["k"], how)) == key(rows.join(lookup, "k", how))


def test_rounds_of_a_vertex_program_leave_the_edges_in_place(spark):
    edges = spark.range(2000).selectExpr("string(id % 3) as pred", "id as sub", "id + 3 as obj", "1 as w")
    state = node_set(edges).select("pred", "id", F.lit(0).alias("val"), F.lit(True).alias("changed"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables that are too large for it
    try:
        with bucketed(edges, "pred", "sub") as stored:
            plan = pregel._round(state, stored, send_if_longer, F.max, keep_larger)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan[plan.index("== Physical Plan ==") :].splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    above = [lines[at]]
    while "Join" not in above[-1]:
        at = next(i for i in range(at - 1, -1, -1) if depth(lines[i]) < depth(above[-1]))
        above.append(lines[at])
    assert not any("Exchange" in line for line in above), above


def test_size_estimates_stay_small_over_many_rounds(spark):
    size = lambda df: df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
    links = spark.createDataFrame([("p", i, i + 1) for i in range(600)], EDGES)
    assert size(connected_components(links, "sub", "obj")) < 64
    walk = pregel.pregel(node_set(links).select("pred", "id", F.lit(0).alias("val")), links, send_if_longer, F.max, keep_larger, 20)
    assert size(walk) < 64
