"""Edge, level and walk operators on small hand-built graphs, checked by brute force.

The triples include the rows real stores carry: repeats, null ends,
self-loops, mutual pairs, a cycle, a long chain and a predicate whose only
rows have a null end.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import types as T

from vpgraph.operators import edges as E
from vpgraph.operators import peeling as P
from vpgraph.operators import walks as W

SCHEMA = T.StructType(
    [
        T.StructField("pred", T.StringType(), False),
        T.StructField("sub", T.LongType(), True),
        T.StructField("obj", T.LongType(), True),
    ]
)

CHAIN = [("chain", i, i + 1) for i in range(100, 160)]
ROWS = (
    [
        # a DAG with two sources and a merge
        ("dag", 1, 2), ("dag", 2, 3), ("dag", 1, 3), ("dag", 3, 4), ("dag", 7, 4),
        ("dag", 4, 5), ("dag", 1, 2), ("dag", 1, 2), ("dag", 5, None), ("dag", None, 9),
        # a cycle with a tail into it and a tail out of it
        ("cyc", 10, 11), ("cyc", 11, 12), ("cyc", 12, 10), ("cyc", 9, 10), ("cyc", 12, 13),
        ("cyc", 20, 21),
        # self-loop and mutual pair
        ("loop", 30, 30), ("loop", 31, 30), ("mutual", 40, 41), ("mutual", 41, 40),
        # only null ends
        ("nulls", None, 5), ("nulls", 6, None),
    ]
    + CHAIN
    + CHAIN[:5]
)


def clean(rows):
    return sorted({(p, s, o) for p, s, o in rows if s is not None and o is not None})


def graphs(rows):
    g = defaultdict(set)
    for p, s, o in clean(rows):
        g[p].add((s, o))
    return g


def brute_levels(edge_set):
    """Longest path ending at each node; None on or below a cycle (fixpoint on lengths)."""
    nodes = {n for e in edge_set for n in e}
    preds = defaultdict(set)
    for s, o in edge_set:
        preds[o].add(s)
    memo, state = {}, {}

    def level(v):
        if v in memo:
            return memo[v]
        if state.get(v) == "open":
            return None
        state[v] = "open"
        best = 0
        for u in preds[v]:
            lu = level(u)
            if lu is None:
                best = None
                break
            best = max(best, lu + 1)
        # a node reached again while open is on a cycle: everything through it is None
        memo[v] = best
        state[v] = "done"
        return best

    out = {}
    for v in nodes:
        out[v] = level(v)
    # nodes on a cycle or reachable from one: propagate None downstream
    bad = {v for v in nodes if out[v] is None}
    changed = True
    while changed:
        changed = False
        for s, o in edge_set:
            if s in bad and o not in bad:
                bad.add(o)
                changed = True
    # a cycle member can memoise a number before its cycle closes; find cycles exactly
    for v in nodes:
        seen, stack = set(), [o for s, o in edge_set if s == v]
        while stack:
            x = stack.pop()
            if x == v:
                bad.add(v)
                break
            if x not in seen:
                seen.add(x)
                stack.extend(o for s, o in edge_set if s == x)
    changed = True
    while changed:
        changed = False
        for s, o in edge_set:
            if s in bad and o not in bad:
                bad.add(o)
                changed = True
    return {v: (None if v in bad else out[v]) for v in nodes}


def brute_capped_walk(edge_set, k):
    """Longest walk of at most k edges ending at each node, by k rounds of relaxation."""
    nodes = {n for e in edge_set for n in e}
    val = {v: 0 for v in nodes}
    for _ in range(k):
        nxt = dict(val)
        for s, o in edge_set:
            nxt[o] = max(nxt[o], min(k, val[s] + 1))
        val = nxt
    return val


@pytest.fixture(scope="module")
def triples(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def edges(triples):
    return E.distinct_edges(triples).cache()


def test_distinct_edges_drop_repeats_and_null_ends(edges):
    assert sorted(tuple(r) for r in edges.collect()) == clean(ROWS)


def test_node_set_and_degrees(edges):
    g = graphs(ROWS)
    want = sorted((p, n) for p, es in g.items() for n in {x for e in es for x in e})
    assert sorted(tuple(r) for r in E.node_set(edges).collect()) == want
    deg = {(r["pred"], r["id"]): (r["in_deg"], r["out_deg"]) for r in E.node_degrees(edges).collect()}
    for p, es in g.items():
        for n in {x for e in es for x in e}:
            assert deg[(p, n)] == (sum(o == n for _, o in es), sum(s == n for s, _ in es))


def test_adjacency_lists_sorted(edges):
    g = graphs(ROWS)
    got = {(r["pred"], r["sub"]): list(r["objs"]) for r in E.adjacency(edges).collect()}
    want = defaultdict(list)
    for p, es in g.items():
        for s, o in sorted(es):
            want[(p, s)].append(o)
    assert got == dict(want)


def test_self_loops(edges):
    assert sorted(tuple(r) for r in E.self_loops(edges).collect()) == [("loop", 30)]


def test_exact_levels_match_brute_force(edges):
    g = graphs(ROWS)
    res = P.exact_levels(edges)
    got = {(r["pred"], r["id"]): r["lvl"] for r in res.levels.collect()}
    for p, es in g.items():
        for n, lvl in brute_levels(es).items():
            assert got[(p, n)] == lvl, (p, n)
    summary = {r["pred"]: (r["cyclic"], r["longest"]) for r in res.summary.collect()}
    assert summary["dag"] == (False, 4)
    assert summary["chain"] == (False, 60)
    assert summary["cyc"][0] is True and summary["cyc"][1] is None
    assert summary["loop"][0] is True
    assert summary["mutual"][0] is True
    assert "nulls" not in summary


@pytest.mark.parametrize("k", [1, 3, 20])
def test_bounded_walk_lengths(edges, k):
    g = graphs(ROWS)
    got = {r["pred"]: r["longest"] for r in P.bounded_walk_lengths(edges, k).collect()}
    for p, es in g.items():
        assert got[p] == max(brute_capped_walk(es, k).values()), p


def test_bounded_walk_vertex_values(edges):
    g = graphs(ROWS)
    got = {(r["pred"], r["id"]): r["val"] for r in P.bounded_walk_vertex_values(edges, 5).collect()}
    for p, es in g.items():
        for n, v in brute_capped_walk(es, 5).items():
            assert got[(p, n)] == v, (p, n)


def test_seeded_walk_values(edges, spark):
    g = graphs(ROWS)
    seeds = W.max_id_seeds(edges)
    got = {(r["pred"], r["id"]): r["val"] for r in W.seeded_walk_values(edges, seeds, 6).collect()}
    want = {}
    for p, es in g.items():
        seed = max(x for e in es for x in e)
        frontier = {seed}
        want[(p, seed)] = 0
        for r in range(1, 7):
            frontier = {o for s, o in es if s in frontier}
            for n in frontier:
                want[(p, n)] = r
    assert got == want


def test_cyclic_predicates(edges):
    got = {r["pred"]: r["cyclic"] for r in P.cyclic_predicates(edges).collect()}
    assert got == {"dag": False, "chain": False, "cyc": True, "loop": True, "mutual": True}


def test_topological_levels_respect_edges(edges):
    lv = {(r["pred"], r["id"]): r["lvl"] for r in P.exact_levels(edges).levels.collect()}
    for p, s, o in clean(ROWS):
        if lv[(p, s)] is not None and lv[(p, o)] is not None:
            assert lv[(p, o)] > lv[(p, s)]
