"""Subjects with very many edges, seeds above long chains, and stores partitioned by predicate, on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vpgraph.operators import peeling, walks
from vpgraph.operators.spread import in_parts, large_keys, repeated
from vpgraph.plans import reports
from vpgraph.sources import vp_store

from .conftest import rows_of

EDGES = "pred string, sub long, obj long"


def hub_edges():
    """A subject with a third of all edges and one edge into it, among random ones; ``ring`` also has a cycle."""
    draw = random.Random(7)
    rows = {("tree", 500, 1000 + i) for i in range(300)} | {("tree", 3, 500), ("ring", 1, 2), ("ring", 2, 1), ("ring", 2, 3)}
    while len(rows) < 900:
        a, b = sorted(draw.sample(range(400), 2))
        rows.add(("tree", a, b))
    return sorted(rows)


def test_levels_are_the_same_when_hubs_are_spread(spark):
    edges = spark.createDataFrame(hub_edges(), EDGES)
    plain, spread = peeling.peel(edges), peeling.peel(edges, hub_edges=50)
    assert rows_of(plain.levels()) == rows_of(spread.levels())
    assert rows_of(plain.outcome) == rows_of(spread.outcome)
    assert rows_of(plain.remaining) == rows_of(spread.remaining)


def test_edges_of_a_hub_lie_in_several_tasks(spark):
    edges = spark.createDataFrame(hub_edges(), EDGES)
    as_for_large_tables = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in as_for_large_tables}
    try:
        for name, value in as_for_large_tables.items():
            spark.conf.set(name, value)
        tasks = [
            peeling.peel(edges, hub_edges=least).removed.where("sub = 500").select(F.spark_partition_id()).distinct().count()
            for least in (50, 10_000)
        ]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks[0] > 2 and tasks[1] == 1
    assert large_keys(edges, ["pred", "sub"], 10_000) is None


def test_parts_of_a_key_meet_its_one_row(spark):
    rows = spark.createDataFrame([("a", i) for i in range(100)] + [("b", 1), (None, 2)], "k string, v long")
    lookup = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, w string")
    large = large_keys(rows, ["k"], 10)
    assert [tuple(r) for r in large.collect()] == [("a", 10)]
    dealt = in_parts(rows, large, ["k"], "v")
    assert dealt.where("k = 'a'").select("part").distinct().count() > 5
    joined = dealt.join(repeated(lookup, large, ["k"]), ["k", "part"], "left").drop("part")
    assert rows_of(joined) == rows_of(rows.join(lookup, "k", "left"))


def test_end_of_a_long_chain_is_reached_in_few_rounds(spark, monkeypatch):
    chain = [("p", i, i + 1) for i in range(5000)]
    edges = spark.createDataFrame(chain + [("p", 9000, 9001), ("p", 9001, 9000), ("q", 1, 2)], EDGES)
    rounds = []
    for module in (walks, peeling):
        monkeypatch.setattr(module, "cut", lambda df, real=module.cut: rounds.append(1) or real(df))
    found = walks.reachable_edges(edges, walks.fixed_seeds(edges, 2).where("pred = 'p'"))
    assert rows_of(found) == sorted(chain[2:], key=repr)
    assert len(rounds) < 30


@pytest.mark.parametrize("seed", range(3))
def test_reachable_edges_match_a_plain_search(spark, seed):
    draw = random.Random(seed)
    pairs = {(draw.randrange(40), draw.randrange(40)) for _ in range(45)}
    start = min(a for a, _ in pairs)
    reached, todo = {start}, [start]
    while todo:
        node = todo.pop()
        new = {b for a, b in pairs if a == node} - reached
        reached |= new
        todo += new
    edges = spark.createDataFrame([("p", *x) for x in pairs], EDGES)
    found = walks.reachable_edges(edges, walks.fixed_seeds(edges, start))
    assert {(r["sub"], r["obj"]) for r in found.collect()} == {x for x in pairs if x[0] in reached}


def test_both_layouts_hold_the_same_rows(spark, tmp_path):
    rows = [(p, i, j) for p in ("7", "_a", "b/c=d", "pred=7", "x%2Fy", "é +") for i, j in ((1, 2), (1, 2), (2, None))]
    triples = spark.createDataFrame(rows, EDGES)
    plain, parted = str(tmp_path / "plain"), str(tmp_path / "parted")
    vp_store.build_vp_store(triples, None, plain)
    vp_store.write_partitioned_store(triples, parted)
    whole = vp_store.read_vp_all(spark, parted)
    assert rows_of(whole) == rows_of(vp_store.read_vp_all(spark, plain)) == rows_of(triples)
    folders = vp_store.list_vp_folders(spark, parted)
    assert [f.pred for f in folders] == sorted({r[0] for r in rows})
    assert rows_of(vp_store.read_vp_folders(spark, folders)) == rows_of(triples)
    assert rows_of(vp_store.read_vp(spark, parted, "b/c=d")) == rows_of(triples.where("pred = 'b/c=d'").drop("pred"))
    assert rows_of(reports.store_report(spark, parted)) == rows_of(reports.store_report(spark, plain))
    plan = whole.where("pred = '7'")._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(pred" in plan


def test_stopped_exact_report_keeps_what_is_finished(spark, tmp_path, monkeypatch):
    """Predicates of different depth finish in different rounds; the run is stopped after the first."""
    deep = [("deep", i, i + d) for i in range(12) for d in (1, 2)]
    shallow = [("shallow", 1, 2), ("shallow", 2, 3), ("shallow", 9, 3)]
    rings = [("ring", 1, 2), ("ring", 2, 3), ("ring", 3, 1), ("ring", 7, 8), ("tail", 1, 2), ("tail", 2, 1), ("tail", 2, 5)]
    triples = spark.createDataFrame(deep + shallow + rings + [("chain", i, i + 1) for i in range(40)], EDGES)
    root, report = str(tmp_path / "store"), str(tmp_path / "report")
    vp_store.build_vp_store(triples, None, root)
    append = reports.ReportSink.append_rows

    def stop_at_deep(sink, rows):
        if any(r[0] == "deep" for r in rows):
            raise RuntimeError("stopped")
        append(sink, rows)

    monkeypatch.setattr(reports.ReportSink, "append_rows", stop_at_deep)
    with pytest.raises(RuntimeError):
        reports.store_report(spark, root, reports.EXACT, report_path=report)
    assert {"shallow", "chain", "ring", "tail"} == reports.ReportSink(spark, report).reported_preds()
    added = []
    monkeypatch.setattr(reports.ReportSink, "append_rows", lambda sink, rows: added.extend(rows) or append(sink, rows))
    whole = reports.store_report(spark, root, reports.EXACT, report_path=report).collect()
    assert [r[0] for r in added] == ["deep"]
    assert {(r["pred"], r["longest_path"], r["status"]) for r in whole} == {
        ("deep", 12, "OK"), ("shallow", 2, "OK"), ("chain", 40, "OK"), ("ring", None, "CYCLIC"), ("tail", None, "CYCLIC"),
    }
