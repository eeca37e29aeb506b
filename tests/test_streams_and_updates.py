"""Streams that are stopped and started again, reports brought up to date, and readers of text files."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vpgraph.operators import edges as ops
from vpgraph.operators import pregel
from vpgraph.plans import reports
from vpgraph.sources import vp_store
from vpgraph.sources.tables import read_done_list
from vpgraph.streaming.counts import run_predicate_counts, start_predicate_counts
from vpgraph.streaming.new_predicates import read_stream_report, start_new_predicate_reports

TRIPLE = "pred string, sub long, obj long"


def random_triples(seed: int, n: int) -> list[tuple]:
    """Rows with repeats and null ends."""
    draw = random.Random(seed)
    end = lambda: draw.choice([None, *range(12)])
    return [(draw.choice("abc"), end(), end()) for _ in range(n)]


def plain_counts(rows: list[tuple]) -> set[tuple]:
    found = defaultdict(lambda: (0, set(), set()))
    for pred, a, b in rows:
        n, edges, nodes = found[pred]
        whole = a is not None and b is not None
        found[pred] = n + 1, edges | ({(a, b)} if whole else set()), nodes | ({a, b} if whole else set())
    return {(pred, n, len(edges), len(nodes)) for pred, (n, edges, nodes) in found.items()}


def test_counts_go_on_after_a_restart(spark, tmp_path):
    source, out, state = (str(tmp_path / x) for x in ("source", "out", "state"))
    rows = []
    for seed in range(3):  # the last start finds rows that an earlier one has counted
        rows += random_triples(seed % 2, 60)
        spark.createDataFrame(rows[-60:], TRIPLE).coalesce(1).write.mode("append").parquet(source)
        got = run_predicate_counts(spark, source, out, state)
        assert {tuple(r) for r in got.collect()} == plain_counts(rows)
    again = run_predicate_counts(spark, source, out, state)  # nothing new has arrived
    assert {tuple(r) for r in again.collect()} == plain_counts(rows)


def test_facts_of_a_stream_are_kept_outside_the_heap(spark, tmp_path):
    source, out, state = (str(tmp_path / x) for x in ("source", "out", "state"))
    spark.createDataFrame(random_triples(1, 60), TRIPLE).write.parquet(source)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    queries = start_predicate_counts(spark, source, out, state)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    for query in queries:
        query.awaitTermination()
        operators = [x for progress in query.recentProgress for x in progress["stateOperators"]]
        assert operators and all(any(name.startswith("rocksdb") for name in x["customMetrics"]) for x in operators)


def test_restarted_stream_reports_each_folder_once(spark, tmp_path):
    staged, landing, report, state = (str(tmp_path / x) for x in ("staged", "landing", "report", "state"))
    graph = [("chain", 1, 2), ("chain", 2, 3), ("loop", 5, 6), ("loop", 6, 5), ("late", 7, 8), ("listed", 1, 2)]
    triples = spark.createDataFrame(graph, TRIPLE)
    vp_store.build_vp_store(triples, triples.select("pred").distinct(), staged)
    done = spark.createDataFrame([("listed",)], "value string")
    (tmp_path / "landing").mkdir()
    expected = set()
    for arrivals, rows in ((["chain", "listed"], {("chain", 2, 3, 2)}), (["loop"], {("loop", 2, 2, 5)}), ([], set()), (["late"], {("late", 1, 2, 1)})):
        for pred in arrivals:
            (tmp_path / "staged" / vp_store.folder_name(pred)).rename(tmp_path / "landing" / vp_store.folder_name(pred))
        start_new_predicate_reports(spark, landing, report, state, done=done, k=5).awaitTermination()
        expected |= rows
        got = [tuple(r)[:4] for r in read_stream_report(spark, report).collect()]
        assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("method, k", [(reports.BOUNDED, 20), (reports.EXACT, None)])
def test_refreshed_report_equals_a_new_one(spark, tmp_path, method, k):
    old = [("grows", 1, 2), ("grows", 2, 3), ("turns", 1, 2), ("turns", 2, 3), ("stays", 4, 5)]
    new = [("grows", 3, 4), ("grows", 1, 2), ("turns", 3, 1), ("first", 8, 9)]
    root, path = str(tmp_path / "store"), str(tmp_path / "report")
    before, batch = spark.createDataFrame(old, TRIPLE), spark.createDataFrame(new, TRIPLE)
    vp_store.build_vp_store(before, before.select("pred").distinct(), root)
    reports.store_report(spark, root, method, k=k, report_path=path)
    vp_store.write_into_folders(batch, root)
    refreshed = reports.refresh_after_append(spark, root, path, batch, method=method, k=k)
    whole = reports.compute_report(before.union(batch), ["grows", "turns", "stays", "first"], method, k=k)
    assert sorted(map(tuple, refreshed.collect())) == sorted(whole)


def test_vertices_between_edge_ends_are_filled(spark):
    pairs = [("gaps", 3, 7), ("gaps", 7, 8), ("dense", 0, 1), ("dense", 1, 2), ("far", 10**15, 2)]
    ranges = ops.filled_vertex_ranges(spark.createDataFrame(pairs, TRIPLE)).collect()
    isolated = {(r.pred, r.id_from, r.id_to) for r in ranges if r.isolated}
    assert isolated == {("gaps", 0, 2), ("gaps", 4, 6), ("far", 0, 1), ("far", 3, 10**15 - 1)}
    ends = [(r.pred, r.id_from) for r in ranges if not r.isolated]
    assert sorted(ends) == sorted({(p, x) for p, a, b in pairs for x in (a, b)})


def test_lines_of_a_done_list_are_kept_as_they_are(spark, tmp_path):
    (tmp_path / "done.txt").write_bytes(b"10017\n10085 \n\n10090\r\n10017")
    assert [r.value for r in read_done_list(spark, str(tmp_path / "done.txt")).collect()] == ["10017", "10085 ", "", "10090\r", "10017"]


@pytest.mark.parametrize("partitions", [1, 5])
def test_edges_of_a_vertex_program_are_dealt_as_asked(spark, monkeypatch, partitions):
    used = []
    plain = pregel._round
    monkeypatch.setattr(pregel, "_round", lambda state, edges, *rules: used.append(edges.inputFiles()) or plain(state, edges, *rules))
    edges = spark.createDataFrame([("p", i, i + 1) for i in range(200)], TRIPLE)
    vertices = ops.node_set(edges).withColumn("val", F.lit(0))
    values = pregel.pregel(vertices, edges, lambda a, w, b: a + w, F.max, F.greatest, 3, partitions=partitions)
    assert {r.id: r.val for r in values.collect()} == {i: min(i, 3) for i in range(201)}
    assert {len(files) for files in used} == {partitions}


def test_later_rounds_of_a_vertex_program_leave_out_edges_of_vertices_that_nothing_enters(spark, monkeypatch):
    read = []
    plain = pregel._round
    monkeypatch.setattr(pregel, "_round", lambda state, edges, *rules: read.append((edges.count(), state.count())) or plain(state, edges, *rules))
    rows = [("p", i, 1000) for i in range(50)] + [("p", 1000, 1001), ("p", 1001, 1002), ("q", 1000, 7)]
    edges = spark.createDataFrame(rows, TRIPLE)
    vertices = ops.node_set(edges).withColumn("val", F.lit(0))
    values = pregel.pregel(vertices, edges, lambda a, w, b: a + w, F.max, F.greatest, 3)
    expected = {("p", i): 0 for i in range(50)} | {("p", 1000): 1, ("p", 1001): 2, ("p", 1002): 3, ("q", 1000): 0, ("q", 7): 1}
    assert {(r.pred, r.id): r.val for r in values.collect()} == expected
    assert read == [(53, 55), (2, 3), (2, 3)]
