"""Per-predicate reports: distinct edges, nodes and a longest-path figure with a status.

A report has one row per predicate::

    pred STRING, edges BIGINT, nodes BIGINT, longest_path INT, status STRING

Status values: ``EMPTY`` (no rows; edges 0, nodes 0, longest_path -1),
``INVALID_NULL`` (some row has a null end; longest_path null), ``UNREADABLE``
/ ``BAD_SCHEMA`` (the folder cannot be scanned; counts null), ``CYCLIC``
(exact and seeded methods: a cycle makes the path unbounded), ``SEED_ABSENT``,
``CAPPED`` (a bounded method reached its cap) and ``OK``.

All predicates are computed together in one distributed loop.  Each
predicate's row is appended to the report folder as soon as its value is
known (one write per round of the predicates that just finished), so an interruption keeps every finished row, and a restart computes only the
predicates missing from the folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (
    CAPPED,
    CYCLIC,
    EMPTY,
    INVALID_NULL,
    OK,
    REPORT_SCHEMA,
    SEED_ABSENT,
    both_ends,
    has_null_end,
)
from ..operators.edges import distinct_edges, node_set
from ..operators.peeling import capped_lengths, exact_lengths, exact_summary
from ..operators.walks import fixed_seeds, frontiers, max_id_seeds, seeded_longest_paths
from ..session import cut
from ..sources.report_store import ReportSink, upsert_report
from ..sources.vp_store import VpFolder, list_vp_folders, read_vp_folders, split_readable

BOUNDED = "bounded"
EXACT = "exact"
MAX_ID_SEED = "max_id_seed"
FIXED_SEED = "fixed_seed"


@dataclass
class _Counts:
    rows: int = 0
    null_rows: int = 0
    edges: int = 0
    nodes: int = 0


@dataclass
class ReportRun:
    """Collects report rows and appends them to an optional sink as they are produced."""

    sink: ReportSink | None
    rows: list[tuple] = field(default_factory=list)

    def emit(self, rows: list[tuple]) -> None:
        if not rows:
            return
        self.rows.extend(rows)
        if self.sink is not None:
            self.sink.append_rows(rows)


def counted_rows(triples: DataFrame) -> DataFrame:
    """The distinct rows ``(pred, sub, obj)`` with how often each occurs (``n``), materialised: all that a report needs of its input."""
    return cut(triples.groupBy("pred", "sub", "obj").agg(F.count("*").alias("n")))


def _per_predicate_counts(counted: DataFrame) -> dict[str, _Counts]:
    """Rows, null-end rows, distinct edges and nodes per predicate (one small row each)."""
    edges = counted.groupBy("pred").agg(
        F.sum("n").alias("rows"), F.sum(F.when(has_null_end(), F.col("n")).otherwise(0)).alias("null_rows"), F.count_if(both_ends()).alias("edges")
    )
    nodes = node_set(counted.where(both_ends())).groupBy("pred").agg(F.count("*").alias("nodes"))
    return {r.pred: _Counts(r.rows, r.null_rows, r.edges, r.nodes or 0) for r in edges.join(nodes, "pred", "left").collect()}


def compute_report(
    triples: DataFrame,
    preds: list[str],
    method: str = BOUNDED,
    k: int | None = 20,
    seed: int = 0,
    run: ReportRun | None = None,
) -> list[tuple]:
    """Report rows for ``preds`` from raw triples ``(pred, sub, obj)``, or from their ``counted_rows``.

    ``method``: ``bounded`` (longest walk capped at ``k``; a cycle gives
    ``k``), ``exact`` (longest path, ``CYCLIC`` on a cycle), ``max_id_seed``
    (longest walk of at most ``k`` edges from the largest node id) or
    ``fixed_seed`` (longest path from ``seed`` to a fixpoint, ``CYCLIC`` if a
    cycle is reachable from it).  Rows are emitted into ``run`` as soon as
    they are known.
    """
    spark = triples.sparkSession
    run = run or ReportRun(None)
    wanted = set(preds)
    counted = triples if "n" in triples.columns else counted_rows(triples)
    counts = _per_predicate_counts(counted)
    early, valid = [], []
    for p in sorted(wanted):
        c = counts.get(p)
        if c is None or c.rows == 0:
            early.append((p, 0, 0, -1, EMPTY))
        elif c.null_rows > 0:
            early.append((p, c.edges, c.nodes, None, INVALID_NULL))
        else:
            valid.append(p)
    run.emit(early)
    if not valid:
        return run.rows
    valid_df = spark.createDataFrame([(p,) for p in valid], "pred string")
    edges = counted.where(both_ends()).join(F.broadcast(valid_df), "pred", "left_semi").select("pred", "sub", "obj")

    def row(p: str, longest: int | None, status: str) -> tuple:
        c = counts[p]
        return (p, c.edges, c.nodes, longest, status)

    if method == EXACT:
        exact_lengths(edges, lambda batch: run.emit([row(p, n, CYCLIC if cyclic else OK) for p, cyclic, n in batch]))
    elif method == BOUNDED:
        if k is None:
            raise ValueError("the bounded method needs a cap k")
        capped_lengths(edges, k, lambda batch: run.emit([row(p, n, CAPPED if n == k else OK) for p, n in batch]))
    elif method == MAX_ID_SEED:
        if k is None:
            raise ValueError("the max-id seeded method needs a round limit k")
        _seeded_bounded(edges, max_id_seeds(edges), k, lambda p, v: row(p, v, CAPPED if v == k else OK), run)
    elif method == FIXED_SEED:
        seeds = fixed_seeds(edges, seed)
        _, outcome = seeded_longest_paths(edges, seeds)
        got = {r.pred: r for r in outcome.collect()}
        out = []
        for p in valid:
            if p not in got:
                out.append(row(p, None, SEED_ABSENT))
            elif got[p].cyclic:
                out.append(row(p, None, CYCLIC))
            else:
                out.append(row(p, got[p].longest, OK))
        run.emit(out)
    else:
        raise ValueError(f"unknown method {method!r}")
    return run.rows


def _seeded_bounded(edges: DataFrame, seeds: DataFrame, k: int, make_row, run: ReportRun) -> None:
    """Longest walk of at most ``k`` edges from each predicate's seed, emitted per predicate.

    A predicate's value is the last round whose frontier holds a node of it.
    """
    alive: set[str] = set()
    r = 0
    for r, frontier in enumerate(frontiers(edges, seeds, k)):
        now = {x.pred for x in frontier.select("pred").distinct().collect()}
        run.emit([make_row(p, r - 1) for p in sorted(alive - now)])
        alive = now
    run.emit([make_row(p, r) for p in sorted(alive)])


def rows_to_report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# --------------------------------------------------------------------------- store-driven reports


def select_folders(
    spark: SparkSession,
    folders: list[VpFolder],
    done: DataFrame | None = None,
    listed: DataFrame | None = None,
) -> list[VpFolder]:
    """Folders not named on ``done`` (skip-list) and, if given, named on ``listed`` (allow-list)."""
    names = spark.createDataFrame([(f.pred,) for f in folders], "pred string")
    if done is not None:
        names = names.join(done.select(F.col("value").alias("pred")).distinct(), "pred", "left_anti")
    if listed is not None:
        names = names.join(listed.select(F.col("value").alias("pred")).distinct(), "pred", "left_semi")
    keep = {r.pred for r in names.collect()}
    return [f for f in folders if f.pred in keep]


def _read_counted(spark: SparkSession, folders: list[VpFolder]) -> tuple[DataFrame, dict[str, str]]:
    """The ``counted_rows`` of all folders that can be read, in one scan if all can, and the status of the others.

    A missing column reads as nulls, so folders without any value in a column have their files looked at.
    """
    try:
        counted = counted_rows(read_vp_folders(spark, folders))
        filled = {r.pred for r in counted.groupBy("pred").agg(F.count("sub").alias("s"), F.count("obj").alias("o")).where("s > 0 and o > 0").collect()}
        _, bad = split_readable(spark, [f for f in folders if f.pred not in filled])
        return counted, bad
    except Exception:
        good, bad = split_readable(spark, folders)
        return counted_rows(read_vp_folders(spark, good)), bad


def store_report(
    spark: SparkSession,
    store_root: str,
    method: str = BOUNDED,
    k: int | None = 20,
    seed: int = 0,
    done: DataFrame | None = None,
    listed: DataFrame | None = None,
    report_path: str | None = None,
    preds: list[str] | None = None,
) -> DataFrame:
    """Report over a VP store, skipping done predicates and resuming a partial report.

    Reads the predicate folders in one scan; a folder that cannot be scanned
    is isolated and reported ``UNREADABLE`` (or ``BAD_SCHEMA``) while the
    others go on.  With ``report_path`` every row is appended to that folder
    as soon as it is known; predicates already present there are not
    recomputed, so a restart after a stop adds only the missing ones and a
    restart of a finished report adds nothing.  ``preds`` restricts the run to
    those predicate folders.  Returns this run's rows, or the whole report
    folder when ``report_path`` is given.
    """
    folders = list_vp_folders(spark, store_root)
    if preds is not None:
        wanted = set(preds)
        folders = [f for f in folders if f.pred in wanted]
    folders = select_folders(spark, folders, done, listed)
    sink = ReportSink(spark, report_path) if report_path else None
    if sink is not None:
        present = sink.reported_preds()
        folders = [f for f in folders if f.pred not in present]
    run = ReportRun(sink)
    counted, bad = _read_counted(spark, folders)
    run.emit([(p, None, None, None, status) for p, status in sorted(bad.items())])
    good = [f.pred for f in folders if f.pred not in bad]
    if good:
        compute_report(counted, good, method, k, seed, run)
    if sink is not None:
        return sink.read()
    return rows_to_report(spark, run.rows)


def table_report(
    triples: DataFrame,
    preds: DataFrame,
    method: str = BOUNDED,
    k: int | None = 20,
    seed: int = 0,
) -> DataFrame:
    """Report straight from a triple table for the predicate ids in ``preds``."""
    spark = triples.sparkSession
    names = sorted(r.pred for r in preds.select("pred").distinct().collect())
    rows = compute_report(triples.join(preds.select("pred").distinct(), "pred", "left_semi"), names, method, k, seed)
    return rows_to_report(spark, rows)


def with_weights(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """``edges`` with the largest weight known of each in a column ``w``, or 1."""
    known = weights.groupBy("pred", "sub", "obj").agg(F.max("weight").alias("w"))
    return edges.join(known, ["pred", "sub", "obj"], "left").select("pred", "sub", "obj", F.coalesce("w", F.lit(1)).cast("long").alias("w"))


def weighted_report(triples: DataFrame, preds: DataFrame, weights: DataFrame) -> DataFrame:
    """``(pred, edges, nodes, longest_weight, status)`` for the ids in ``preds``, with edges that carry weights.

    ``weights`` is ``(pred, sub, obj, weight)``.  The largest weight of an edge counts; an edge
    without one weighs 1, and pairs that are no edge are ignored.
    """
    edges = cut(distinct_edges(triples))
    heaviest = exact_summary(with_weights(edges, weights))
    rows = triples.groupBy("pred").agg(F.count_if(has_null_end()).alias("nulls"))
    counts = edges.groupBy("pred").agg(F.count("*").alias("edges"))
    nodes = node_set(edges).groupBy("pred").agg(F.count("*").alias("nodes"))
    found = preds.select("pred").distinct()
    for side in (rows, counts, nodes, heaviest):
        found = found.join(side, "pred", "left")
    status = F.when(F.col("nulls").isNull(), EMPTY).when(F.col("nulls") > 0, INVALID_NULL).when(F.col("cyclic"), CYCLIC).otherwise(OK)
    found = found.withColumn("status", status)
    weight = F.when(F.col("status") == EMPTY, -1).when(F.col("status") == OK, F.col("longest")).cast("long")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return found.select("pred", none("edges"), none("nodes"), weight.alias("longest_weight"), "status")


def refresh_after_append(
    spark: SparkSession,
    store_root: str,
    report_path: str,
    appended: DataFrame,
    done: DataFrame | None = None,
    method: str = BOUNDED,
    k: int | None = 20,
) -> DataFrame:
    """Bring a report up to date after ``appended`` triples were added to the store.

    Only predicates that received rows are recomputed (over their whole
    folders); their report rows are replaced, all other rows stay as they were.
    """
    touched = sorted(r.pred for r in appended.select("pred").distinct().collect())
    fresh = store_report(spark, store_root, method, k=k, done=done, preds=touched)
    return upsert_report(spark, report_path, fresh)
