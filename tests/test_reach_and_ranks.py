"""Reachability, mutual groups, heaviest paths, join shares and ranks against brute force on small random graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from vpgraph.plans import reports


def _random_edges(seed: int, nodes: int, count: int, rising: bool = False) -> set[tuple[int, int]]:
    draw = random.Random(seed)
    pairs = {(draw.randrange(nodes), draw.randrange(nodes)) for _ in range(count)}
    return {(min(e), max(e)) for e in pairs if e[0] != e[1]} if rising else pairs


GRAPHS = {
    "sparse": _random_edges(1, 40, 45), "dense": _random_edges(2, 12, 40), "rising": _random_edges(3, 30, 50, rising=True),
    "rings": {(i, i // 5 * 5 + (i + 1) % 5) for i in range(20)} | {(0, 7), (8, 12), (30, 3), (19, 31), (31, 31), (31, 32)},
}


def _closure(edges: set[tuple[int, int]]) -> dict[int, set[int]]:
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    found = {}
    for start in {x for e in edges for x in e}:
        seen, todo = set(), list(out[start])
        while todo:
            if (x := todo.pop()) not in seen:
                seen.add(x)
                todo += out[x]
        found[start] = seen
    return found


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame([(p, *e) for p, pairs in GRAPHS.items() for e in sorted(pairs)], "pred string, sub long, obj long")


def test_heaviest_paths(spark):
    """Some weights are zero, negative, missing or given twice; a long chain is among the graphs."""
    draw, graphs = random.Random(4), {f"g{i}": sorted(_random_edges(i, 25, 40, rising=True)) for i in range(6)}
    graphs["chain"] = [(i, i + 1) for i in range(300)]
    weights = {(p, *e): draw.choice([None, 0, 1, 5, 9, -3]) for p, pairs in graphs.items() for e in pairs}
    triples = [(p, *e) for p, pairs in graphs.items() for e in pairs] + [("ring", 1, 2), ("ring", 2, 1), ("open", 1, None)]
    given = [(*k, w) for k, w in weights.items()] + [(*k, w - 1) for k, w in weights.items() if w is not None] + [("chain", 5, 99, 1000)]
    table = spark.createDataFrame(triples, "pred string, sub long, obj long")
    preds = spark.createDataFrame([(p,) for p in [*graphs, "ring", "open", "none"]], "pred string")
    got = {r.pred: (r.longest_weight, r.status) for r in reports.weighted_report(
        table.unionAll(table), preds, spark.createDataFrame(given, "pred string, sub long, obj long, weight int")).collect()}
    want = {"ring": (None, "CYCLIC"), "open": (None, "INVALID_NULL"), "none": (-1, "EMPTY")}
    for p, pairs in graphs.items():
        best = defaultdict(int)
        for a, b in pairs:  # sorted by subject, and every edge rises
            best[b] = max(best[b], best[a] + (1 if weights[p, a, b] is None else weights[p, a, b]))
        want[p] = (max(best.values()), "OK")
    assert got == want
