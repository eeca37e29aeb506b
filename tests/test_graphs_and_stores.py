"""Small graphs with known answers, and stores and reports that are damaged, stopped or extended."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vpgraph.operators import edges as ops
from vpgraph.operators import peeling, walks
from vpgraph.operators.components import component_sizes, size_counts
from vpgraph.plans import reports
from vpgraph.sources import vp_store
from vpgraph.sources.report_store import upsert_report

FOREST = [(0, 1), (1, 2), (2, 3), (3, 4), (5, 6)]
DIAMOND = [(1, 2), (1, 3), (2, 4), (3, 4)]
RING = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 1)]
HIDDEN_CYCLE = [(1, 2), (2, 3), (3, 4), (4, 2), (4, 5)]


def graph(spark, **pairs):
    rows = [(pred, a, b) for pred, edges in pairs.items() for a, b in edges]
    return spark.createDataFrame(rows, "pred string, sub long, obj long")


def test_exact_reports_of_known_graphs(spark):
    chain = [(i, i + 1) for i in range(500)]
    g = graph(spark, forest=FOREST, diamond=DIAMOND, ring=RING, hidden=HIDDEN_CYCLE, chain=chain)
    got = {r[0]: r[3:] for r in reports.compute_report(g, ["forest", "diamond", "ring", "hidden", "chain"], reports.EXACT)}
    assert got == {
        "forest": (4, "OK"), "diamond": (2, "OK"), "ring": (None, "CYCLIC"), "hidden": (None, "CYCLIC"), "chain": (500, "OK"),
    }


def test_longest_paths_from_seeds_that_exist(spark):
    g = graph(spark, forest=FOREST, ring=[(0, 1), (1, 2), (2, 1)], apart=[(0, 1), (7, 8), (8, 7)])
    got = {r[0]: r[3:] for r in reports.compute_report(g, ["forest", "ring", "apart"], reports.FIXED_SEED, seed=0)}
    assert got == {"forest": (4, "OK"), "ring": (None, "CYCLIC"), "apart": (1, "OK")}
    values, _ = walks.seeded_longest_paths(g, walks.fixed_seeds(g, 0))
    assert {tuple(r) for r in values.where("pred = 'forest'").collect()} == {("forest", i, i) for i in range(5)}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_dense_index_of_many_rows(spark, reuse):
    """More rows than the sample from which range bounds are cut, with an extra column to filter on."""
    rows = spark.range(120_000).select((F.col("id") % 3).cast("string").alias("pred"), (F.col("id") * 7919 % 1_000_003).alias("id"), F.lit(1).alias("more"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        found = ops.dense_index(rows, "pred", ["id"]).where("more = 1")
        order = found.groupBy("pred").agg(F.count("*"), F.countDistinct("idx"), F.min("idx"), F.max("idx"), F.corr("idx", "id"))
        for _, n, distinct, low, high, rising in order.collect():
            assert (n, distinct, low, high) == (40_000, 40_000, 0, 39_999) and rising > 0.99
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_topological_order_and_witness(spark):
    g = graph(spark, forest=FOREST, diamond=DIAMOND, ring=RING)
    place = {(r.pred, r.id): r.pos for r in peeling.topological_order(g).collect()}
    assert {p for p, _ in place} == {"forest", "diamond"}
    assert all(place[p, a] < place[p, b] for p, e in (("forest", FOREST), ("diamond", DIAMOND)) for a, b in e)
    paths = {r.pred: (r.length, r.path) for r in peeling.longest_path_witness(g).collect()}
    assert paths["forest"] == (4, [0, 1, 2, 3, 4]) and paths["diamond"][1] in ([1, 2, 4], [1, 3, 4])


def test_components(spark):
    g = graph(spark, a=[(1, 2), (3, 2), (9, 9), *((i, i + 1) for i in range(100, 160))], b=[(2, 9)])
    found = component_sizes(g)
    got = {(r.pred, r.id): (r.component, r.size) for r in found.collect()}
    assert got["a", 3] == (1, 3) and got["a", 9] == (9, 1) and got["a", 160] == (100, 61) and got["b", 9] == (2, 2)
    assert {tuple(r) for r in size_counts(found).collect()} == {("a", 3, 1), ("a", 1, 1), ("a", 61, 1), ("b", 2, 1)}


def test_damaged_folders_leave_the_rest_alone(spark, tmp_path):
    """The damage is made up for the test."""
    root = tmp_path / "store"
    vp_store.build_vp_store(graph(spark, good=FOREST, pages=[(i, i + 1) for i in range(2000)]), None, str(root))
    spark.createDataFrame([("x", "y")], "sub string, obj string").write.parquet(str(root / "text"))
    spark.createDataFrame([(1,)], "sub long").write.parquet(str(root / "missing"))
    (root / "junk").mkdir()
    (root / "junk" / "part-0.parquet").write_bytes(b"this is no parquet file")
    part = next((root / "pages").glob("part-*.parquet"))
    data = bytearray(part.read_bytes())
    data[4 : len(data) // 2] = b"\xff" * (len(data) // 2 - 4)  # the footer stays whole
    part.write_bytes(data)
    for crc in (root / "pages").glob(".*.crc"):
        crc.unlink()
    report = {r.pred: r for r in reports.store_report(spark, str(root), k=10).collect()}
    assert (report["good"].edges, report["good"].longest_path, report["good"].status) == (5, 4, "OK")
    status = {p: r.status for p, r in report.items()}
    assert status == {"good": "OK", "text": "BAD_SCHEMA", "missing": "BAD_SCHEMA", "junk": "UNREADABLE", "pages": "UNREADABLE"}
    checked = {r.pred: r.status for r in vp_store.validate_vp_store(spark, str(root)).collect()}
    assert checked == status


def test_ids_that_readers_would_pass_over_are_kept(spark, tmp_path):
    vp_store.build_vp_store(spark.createDataFrame([("_hidden", 1, 2)], "pred string, sub long, obj long"), None, str(tmp_path / "store"))
    assert [f.pred for f in vp_store.list_vp_folders(spark, str(tmp_path / "store"))] == ["_hidden"]


def test_merge_adds_each_edge_once(spark, tmp_path):
    root, aside = str(tmp_path / "store"), str(tmp_path / "aside")
    vp_store.build_vp_store(graph(spark, a=FOREST, b=RING), None, root)
    batch = spark.createDataFrame([("a", 0, 1), ("a", 8, 9), ("a", 8, 9), ("c", 1, 2), ("c", 1, None)], "pred string, sub long, obj long")
    assert sorted(vp_store.merge_into_store(batch, root, aside, "1")) == ["a", "c"]
    assert vp_store.merge_into_store(batch, root, aside, "1") == []
    want = [("a", *e) for e in [*FOREST, (8, 9)]] + [("b", *e) for e in RING] + [("c", 1, 2)]
    assert sorted(map(tuple, vp_store.read_vp_all(spark, root).collect())) == sorted(want)
    assert spark.read.parquet(aside).count() == 1


def test_stopped_report_goes_on(spark, tmp_path):
    root, path = str(tmp_path / "store"), str(tmp_path / "report")
    vp_store.build_vp_store(graph(spark, a=FOREST, b=RING), None, root)
    reports.store_report(spark, root, k=20, report_path=path, preds=["a"])
    before = {p.name for p in (tmp_path / "report").glob("part-*")}
    for _ in range(2):
        whole = reports.store_report(spark, root, k=20, report_path=path)
        assert sorted((r.pred, r.longest_path) for r in whole.collect()) == [("a", 4), ("b", 20)]
    assert before <= {p.name for p in (tmp_path / "report").glob("part-*")}


def test_upsert_leaves_written_rows_alone(spark, tmp_path):
    path = tmp_path / "report"
    rows = lambda *x: reports.rows_to_report(spark, list(x))
    upsert_report(spark, str(path), rows(("a", 1, 2, 1, "OK"), ("b", 1, 2, 1, "OK")))
    before = {p.name: p.read_bytes() for p in path.glob("part-*")}
    for _ in range(2):
        got = upsert_report(spark, str(path), rows(("b", 5, 6, 3, "OK"), ("c", 7, 8, None, "CYCLIC")))
        assert sorted((r.pred, r.edges) for r in got.collect()) == [("a", 1), ("b", 5), ("c", 7)]
    assert all((path / name).read_bytes() == data for name, data in before.items())


def test_component_search_follows_only_pointers_that_others_point_at(spark, monkeypatch):
    from vpgraph.operators import components

    sizes, plain = [], components.settle_counting

    def counted(df, condition):
        table, n = plain(df, condition)
        if condition == "moved":
            sizes.append(table.count())
        return table, n

    monkeypatch.setattr(components, "settle_counting", counted)
    star = spark.createDataFrame([(0, i) for i in range(1, 300)] + [(0, -1)], "a long, b long")
    found = components.connected_components(star, "a", "b").collect()
    assert {r.node: r.component for r in found} == {i: -1 for i in range(-1, 300)}
    assert sizes and max(sizes) == 2
