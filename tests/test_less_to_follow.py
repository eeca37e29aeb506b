"""Loops follow only the edges that need several rounds."""

from __future__ import annotations

import pytest

from vpgraph.operators import peeling, walks

EDGES = "pred string, sub bigint, obj bigint"


def test_edges_of_sources_are_not_peeled(spark, monkeypatch):
    rows = [("a", n, 1) for n in range(10, 40)] + [("b", 1, 2), ("b", 2, 3), ("b", 9, 3), ("b", 3, 4)]
    seen = []
    peel = peeling.peel
    monkeypatch.setattr(peeling, "peel", lambda edges, **more: seen.append(edges.where("pred = 'a'").count()) or peel(edges, **more))
    found = {(r.pred, r.id): r.lvl for r in peeling.exact_levels(spark.createDataFrame(rows, EDGES)).levels.collect()}
    assert seen == [0]
    assert found == {("a", n): 0 for n in range(10, 40)} | {("a", 1): 1, ("b", 1): 0, ("b", 9): 0, ("b", 2): 1, ("b", 3): 2, ("b", 4): 3}


def test_summary_needs_no_level_of_every_node(spark, monkeypatch):
    monkeypatch.setattr(peeling, "exact_levels", None)
    rows = [("a", 5, 1), ("b", 1, 2), ("b", 2, 3), ("c", 1, 2), ("c", 2, 1), ("d", 7, 7)]
    found = {tuple(r) for r in peeling.cyclic_predicates(spark.createDataFrame(rows, EDGES)).collect()}
    assert found == {("a", False), ("b", False), ("c", True), ("d", True)}


def test_a_capped_search_stops_once_the_cap_is_proven(spark, monkeypatch):
    stored = []
    for name in ("cut", "settle"):
        monkeypatch.setattr(peeling, name, lambda df, keep=getattr(peeling, name): stored.append(1) or keep(df))
    rows = [("long", i, i + 1) for i in range(100)] + [("short", i, i + 1) for i in range(3)] + [("near", i, i + 1) for i in range(19)]
    rows += [("fork", 0, 1), ("fork", 0, 2), ("ring", 5, 6), ("ring", 6, 5)]
    found = {r.pred: r.longest for r in peeling.bounded_walk_lengths(spark.createDataFrame(rows, EDGES), 20).collect()}
    assert found == {"long": 20, "short": 3, "near": 19, "fork": 1, "ring": 20}
    stored.clear()
    peeling.bounded_walk_lengths(spark.createDataFrame(rows[:100], EDGES), 20).collect()
    assert len(stored) <= 10


def test_rounds_from_a_seed_leave_the_edges_where_they_lie(spark, monkeypatch):
    plans = []
    for name in ("cut", "settle_counting"):
        keep = getattr(walks, name)
        monkeypatch.setattr(walks, name, lambda df, *more, keep=keep: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, *more))
    edges = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), ("a", 3, 2), ("b", 9, 8)], EDGES)
    found = {tuple(r) for r in walks.seeded_walk_values(edges, spark.createDataFrame([("a", 1), ("b", 9)], "pred string, id bigint"), 4).collect()}
    assert found == {("a", 1, 0), ("a", 2, 3), ("a", 3, 4), ("b", 9, 0), ("b", 8, 1)}
    steps = [p for p in plans if "Join" in p]
    assert len(steps) == 4 and all(p.count("Exchange hashpartitioning") <= 2 for p in steps)
