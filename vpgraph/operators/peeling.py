"""Level peeling: exact longest paths, topological levels and cycle detection.

One loop serves every predicate at once.  In round ``r`` the remaining edges
``R`` are split by whether their subject still has an incoming edge in ``R``:

* edges whose subject has none leave ``R``; that subject's *level* is ``r``
  (the length of the longest path ending at it);
* a predicate whose ``R`` becomes empty is acyclic and finished: its longest
  path is ``r + 1`` edges;
* a predicate that loses no edge in a round has *stalled*: what remains of it
  is exactly the set of edges on a cycle or downstream of one.

Finished and stalled predicates leave the loop at once, so one deep or cyclic
predicate does not hold up the rest, and each round costs only the edges still
remaining.  ``R`` is check-pointed every round so the lineage stays one round
deep and a lost executor costs at most one round.

The per-round control information collected on the driver is one row per
still-active predicate (its edge counts); no edge or node reaches the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import cut, settle, settle_counting
from .edges import dense_index, node_set, reverse_edges
from .spread import in_parts, large_keys, repeated

DONE = "DONE"  # acyclic, fully peeled
STALLED = "STALLED"  # a cycle remains
OPEN = "OPEN"  # round limit reached with edges left

#: Rounds of a capped search before it looks for predicates that surely reach the cap.
_BEFORE_PROOF = 2


@dataclass
class PeelResult:
    """Outcome of peeling.

    ``outcome``: ``(pred, outcome, rounds)`` per predicate with edges, where
    ``rounds`` is the round in which it finished or stalled, or the number of
    rounds run when the limit was hit.
    ``removed``: every peeled edge ``(pred, sub, obj, w, sl)`` with ``sl`` the
    final level of its subject.
    ``remaining``: the edges never peeled (on or below a cycle, or beyond the
    round limit).
    ``edges``: the input edges.
    ``max_rounds``: the limit used, or None.
    """

    outcome: DataFrame
    removed: DataFrame
    remaining: DataFrame
    edges: DataFrame
    max_rounds: int | None

    def levels(self) -> DataFrame:
        """``(pred, id, lvl)`` for every node: weight of the heaviest path ending at it.

        With unit weights that is the number of edges of the longest path.
        ``lvl`` is null for nodes on or downstream of a cycle (or, with a round
        limit, for nodes whose level could not be settled within it).
        """
        nodes = node_set(self.edges)
        via_in = self.removed.groupBy("pred", F.col("obj").alias("id")).agg(F.max(F.col("sl") + F.col("w")).alias("in_lvl"))
        blocked = self.remaining.select("pred", F.col("obj").alias("id")).distinct().withColumn("blocked", F.lit(True))
        return (
            nodes.join(via_in, ["id", "pred"], "left")
            .join(blocked, ["id", "pred"], "left")
            .select(
                "pred",
                "id",
                F.when(F.col("blocked").isNull(), F.greatest(F.col("in_lvl"), F.lit(0))).alias("lvl"),
            )
        )


def peel(
    edges: DataFrame,
    max_rounds: int | None = None,
    on_finished: Callable[[list[tuple[str, str, int]], DataFrame], None] | None = None,
    hub_edges: int = 1_000_000,
) -> PeelResult:
    """Peel sources off ``edges`` ``(pred, sub, obj[, w[, sl]])`` (distinct, non-null) for all predicates.

    ``sl`` is a level that the edge's subject has at least, 0 by default.

    Each round is one Spark job: the remaining edges of the previous round are
    aggregated by target (does the node still have a remaining in-edge, and
    the best level offered by in-edges removed last round) and joined back on
    ``(pred, sub)``; edges whose subject has no remaining in-edge are removed,
    their subject's level now final.  The per-predicate "some edge kept /
    some edge removed" flags are gathered with ``observe`` during the same
    job, so deciding which predicates finished costs no extra job.

    With ``max_rounds`` the loop stops after that many rounds; predicates still
    holding edges then have levels of at least ``max_rounds`` left open.
    Subjects with at least ``hub_edges`` edges have them dealt over several tasks,
    where they stay for all rounds; what a round finds out about such a subject
    is repeated for each of its parts.
    ``on_finished`` is called after every round with the ``(pred, outcome,
    rounds)`` of the predicates that finished or stalled in it, and once at
    the end with the open ones, so callers can save results as they appear.  Its
    second argument holds the edges ``(pred, w, sl)`` peeled since the call before.
    """
    spark = edges.sparkSession
    w = F.col("w").cast("long") if "w" in edges.columns else F.lit(1).cast("long")
    # Round state: the edges still in play with their subject's best level so far.
    sl = F.col("sl") if "sl" in edges.columns else F.lit(0).cast("long")
    state = cut(edges.select("pred", "sub", "obj", w.alias("w"), sl.alias("sl"), F.lit(True).alias("kept")))
    hubs = large_keys(state, ["pred", "sub"], hub_edges)
    subject = ["sub", "pred"]
    if hubs is not None:
        state = in_parts(state, hubs, subject, "obj")
        subject = [*subject, "part"]
    removed_parts: list[DataFrame] = []
    told = 0
    leftover_parts: list[DataFrame] = []
    outcome_rows: list[tuple[str, str, int]] = []
    stalled_all: list[str] = []
    r = 0
    open_state = True
    while max_rounds is None or r < max_rounds:
        src = state.where(~F.col("pred").isin(stalled_all)) if stalled_all else state
        offer = src.groupBy("pred", F.col("obj").alias("sub")).agg(
            F.max(F.col("kept").cast("int")).alias("has_in"),
            F.max(F.when(~F.col("kept"), F.col("sl") + F.col("w"))).alias("offer"),
        )
        if hubs is not None:
            offer = repeated(offer, hubs, ["pred", "sub"])
        live = src.where(F.col("kept"))
        step = live.drop("kept").join(offer, subject, "left").select(
            *subject,
            "obj",
            "w",
            F.greatest(F.col("sl"), F.coalesce(F.col("offer"), F.col("sl"))).alias("sl"),
            F.coalesce(F.col("has_in") == 1, F.lit(False)).alias("kept"),
        )
        flags = Observation(f"peel-{uuid.uuid4().hex[:8]}")
        state = cut(step.observe(flags, F.collect_set(F.struct("pred", "kept")).alias("flags")))
        seen: dict[str, set[bool]] = {}
        for item in flags.get["flags"]:
            seen.setdefault(item["pred"], set()).add(bool(item["kept"]))
        if not seen:
            open_state = False
            break
        stalled = sorted(p for p, f in seen.items() if f == {True})
        finished = sorted(p for p, f in seen.items() if f == {False})
        newly = [(p, STALLED, r) for p in stalled] + [(p, DONE, r) for p in finished]
        outcome_rows += newly
        removed_parts.append(state.where(~F.col("kept")))
        if on_finished is not None and newly:
            on_finished(newly, _levels_of(removed_parts[told:]))
            told = len(removed_parts)
        if stalled:
            leftover_parts.append(state.where(F.col("pred").isin(stalled)))
            stalled_all += stalled
        r += 1
        if len(stalled) + len(finished) == len(seen):
            open_state = False
            break
    if open_state:
        live = state.where(F.col("kept"))
        if stalled_all:
            live = live.where(~F.col("pred").isin(stalled_all))
        open_preds = sorted(row.pred for row in live.select("pred").distinct().collect())
        outcome_rows += [(p, OPEN, r) for p in open_preds]
        if on_finished is not None and open_preds:
            on_finished([(p, OPEN, r) for p in open_preds], _levels_of(removed_parts[told:] or [state.limit(0)]))
        leftover_parts.append(live)
    cols = ["pred", "sub", "obj", "w", "sl"]
    empty = spark.createDataFrame([], "pred string, sub bigint, obj bigint, w bigint, sl bigint")
    removed = _union_all([p.select(*cols) for p in removed_parts], empty)
    leftover = _union_all([p.select(*cols) for p in leftover_parts], empty).select("pred", "sub", "obj")
    outcome = spark.createDataFrame(outcome_rows, "pred string, outcome string, rounds int")
    return PeelResult(outcome, removed, leftover, edges, max_rounds)


def _levels_of(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [p.select("pred", "w", "sl") for p in parts])


def _union_all(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for p in parts:
        out = out.unionByName(p)
    return out


def jump_chains(edges: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """Shortcut every node with exactly one in-edge to its nearest junction.

    ``edges`` is ``(pred, sub, obj, w)``; nodes in ``stops`` ``(pred, id)`` count as junctions too.

    Returns ``(pred, id, anc, d)`` for each node with in-degree 1: ``anc`` is
    the first node up its chain of single in-edges whose in-degree is not 1
    (a source or a merge point) and ``d`` the weight of the edges to it; ``anc``
    is null when the chain never reaches one (it runs round a cycle).  A node
    entered by a negative weight counts as a junction, as a path may begin there.

    Pointer doubling: every round each unresolved node adds its pointer's
    distance and takes its pointer's pointer, so a chain of length ``L`` is
    resolved in about ``log2(L)`` rounds, one job each.  A round that resolves
    nothing leaves only nodes on or below a pure cycle, and ends the loop.
    """
    entered = edges.groupBy("pred", F.col("obj").alias("id")).agg(F.count("*").alias("n"), F.min("w").alias("least"), F.min("sub").alias("anc"))
    single = entered.where("n = 1 and least >= 0")
    if stops is not None:
        single = single.join(stops, ["id", "pred"], "left_anti")
    return _jumps(single.select("pred", "id", "anc", F.col("least").alias("d"), F.lit(0).cast("long").alias("base"))).drop("base")


def _jumps(links: DataFrame) -> DataFrame:
    """Follow the pointers ``(pred, id, anc, d, base)`` to the first node without one, as ``jump_chains`` does.

    ``base`` tells something about ``anc`` and is replaced along with it.  Nodes at the end of their
    chain leave the rounds, so a round costs the pointers still open and what they may point to.
    """
    state, pending = settle_counting(links.withColumn("open", F.lit(True)), "open")
    while pending:
        ahead = state.select(
            "pred", F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("d").alias("d2"), F.col("base").alias("base2"), F.lit(True).alias("more")
        )
        further = lambda new, old, kind: F.when(F.col("more"), new).otherwise(F.col(old)).cast(kind).alias(old)
        step = state.where("open").join(ahead, ["anc", "pred"], "left").select(
            "pred", "id", further(F.col("anc2"), "anc", "long"), further(F.col("d") + F.col("d2"), "d", "long"), further(F.col("base2"), "base", "long"),
            F.coalesce("more", F.lit(False)).alias("open"),
        )
        state, still = settle_counting(step.unionByName(state.where("not open")), "open")
        if still == pending:
            break
        pending = still
    return state.select("pred", "id", F.when(~F.col("open"), F.col("anc")).alias("anc"), "d", "base")


@dataclass
class _Contracted:
    """A graph without its first layer of edges and with chains shortened, for peeling.

    ``nodes``: ``(pred, id, n, least, most, sub)`` for every node: its number of in-edges, their
    smallest and largest weight and smallest subject; ``n`` is 0 for sources.
    ``jumps``: ``(pred, id, anc, d, base)`` for the nodes inside chains.
    ``edges``: ``(pred, sub, obj, w, sl)`` between the other nodes.
    """

    nodes: DataFrame
    jumps: DataFrame
    edges: DataFrame


def _contracted(e: DataFrame) -> _Contracted:
    """Leave out edges from sources, and let single edges stand for whole chains.

    An edge from a source only says that the level of its object is at least its weight, which
    one grouping finds for all nodes.  Where most subjects are sources, little is left to peel.
    """
    e = settle(e)
    none = F.lit(None).cast("long")
    ends = e.select("pred", F.col("obj").alias("id"), "w", "sub").unionAll(e.select("pred", "sub", none, none))
    nodes = settle(
        ends.groupBy("pred", "id").agg(F.count("w").alias("n"), F.min("w").alias("least"), F.max("w").alias("most"), F.min("sub").alias("sub"))
    )
    entered = nodes.where("n > 0").select("pred", F.col("id").alias("sub"), F.greatest("most", F.lit(0).cast("long")).alias("sl"))
    inner = settle(e.join(entered, ["sub", "pred"]))
    single = nodes.where("n = 1 and least >= 0").join(entered, ["sub", "pred"])
    jumps = _jumps(single.select("pred", "id", F.col("sub").alias("anc"), F.col("least").alias("d"), F.col("sl").alias("base")))
    into_junction = inner.join(jumps.select("pred", F.col("id").alias("obj")), ["obj", "pred"], "left_anti")
    src_jump = jumps.select("pred", F.col("id").alias("sub"), F.col("anc").alias("a"), F.col("d").alias("ad"), "base", F.lit(True).alias("chained"))
    contracted = into_junction.join(src_jump, ["sub", "pred"], "left").select(
        "pred",
        F.when(F.col("chained").isNull(), F.col("sub")).when(F.col("a").isNotNull(), F.col("a")).otherwise(F.col("obj")).alias("sub"),
        "obj",
        (F.col("w") + F.coalesce("ad", F.lit(0))).alias("w"),
        # a junction fed by a ring gets a loop, whose subject is the junction itself
        F.when(F.col("chained").isNull(), F.col("sl")).when(F.col("a").isNotNull(), F.col("base")).otherwise(F.lit(0)).alias("sl"),
    )
    # Rows move between join and grouping, so that Spark may split the join's large partitions.
    contracted = contracted.repartition("pred", "sub", "obj").groupBy("pred", "sub", "obj").agg(F.max("w").alias("w"), F.max("sl").alias("sl"))
    return _Contracted(nodes, jumps, contracted)


def exact_lengths(edges: DataFrame, on_finished: Callable[[list[tuple[str, bool, int | None]]], None]) -> None:
    """Hand over ``(pred, cyclic, longest)`` of every predicate with edges as soon as it is known.

    ``edges`` is ``(pred, sub, obj[, w])``.  As in ``exact_levels``, chains are contracted first.
    Each junction also gets an edge to the far end of its heaviest chain, and a ring without any
    junction gets a loop, so that the peeled edges alone tell how long the longest path is.
    Predicates whose edges all leave sources are known before the peeling.
    """
    w = F.col("w").cast("long") if "w" in edges.columns else F.lit(1).cast("long").alias("w")
    parts = _contracted(edges.select("pred", "sub", "obj", w))
    ends = parts.jumps.groupBy("pred", "anc").agg(F.max_by("id", "d").alias("obj"), F.max("d").alias("w"), F.max("base").alias("sl"))
    rest = settle(parts.edges.unionByName(ends.select("pred", F.coalesce("anc", "obj").alias("sub"), "obj", "w", "sl")))
    longest = {r.pred: max(r.most, 0) for r in parts.nodes.groupBy("pred").agg(F.max("most").alias("most")).collect()}
    deeper = {r.pred for r in rest.select("pred").distinct().collect()}
    if shallow := sorted(longest.keys() - deeper):
        on_finished([(p, False, longest[p]) for p in shallow])

    def finished(batch: list[tuple[str, str, int]], peeled: DataFrame) -> None:
        for row in peeled.groupBy("pred").agg(F.max(F.col("sl") + F.col("w")).alias("most")).collect():
            longest[row.pred] = max(longest[row.pred], row.most)
        on_finished([(p, outcome != DONE, longest[p] if outcome == DONE else None) for p, outcome, _ in batch])

    if deeper:
        peel(rest, on_finished=finished)


@dataclass
class ExactLevels:
    """Exact levels of every node and a per-predicate summary.

    ``levels``: ``(pred, id, lvl)``; ``lvl`` = edges (or their weight) of the longest
    path ending at the node, null on or downstream of a cycle.
    ``summary``: ``(pred, cyclic, longest)`` for every predicate with edges.
    """

    levels: DataFrame
    summary: DataFrame


def exact_levels(edges: DataFrame) -> ExactLevels:
    """Exact longest-path levels for all predicates, kept in files, and what follows from them for each predicate."""
    lv = settle(node_levels(edges))
    summary = lv.groupBy("pred").agg(
        (F.count(F.lit(1)) > F.count("lvl")).alias("cyclic"),
        F.max("lvl").alias("longest"),
    ).select("pred", "cyclic", F.when(~F.col("cyclic"), F.col("longest")).alias("longest"))
    return ExactLevels(lv, summary)


def exact_summary(edges: DataFrame) -> DataFrame:
    """The ``summary`` of ``exact_levels``, found without the level of every node."""
    rows: list[tuple[str, bool, int | None]] = []
    exact_lengths(edges, rows.extend)
    return edges.sparkSession.createDataFrame(rows, f"pred string, cyclic boolean, longest {'bigint' if 'w' in edges.columns else 'int'}")


def node_levels(edges: DataFrame) -> DataFrame:
    """``(pred, id, lvl)``: exact longest-path levels for all predicates, with chains contracted first.

    ``edges`` is ``(pred, sub, obj[, w])``; without weights every edge counts 1.

    Long chains of single in-edges would cost one peeling round per edge.
    They are shortcut by pointer doubling (``jump_chains``); the peeling then
    runs on the much shallower graph of junctions (sources and merge points)
    whose edges carry the chain lengths as weights.  A node inside a chain
    gets its junction's level plus its distance from it.  Nodes of chains
    that never reach a junction sit on or below a pure cycle and stay null;
    a junction fed by such a chain gets a self-loop so that peeling marks it,
    and everything below it, as cyclic too.
    """
    kind = "long" if "w" in edges.columns else "int"
    w = F.col("w").cast("long") if "w" in edges.columns else F.lit(1).cast("long").alias("w")
    parts = _contracted(edges.select("pred", "sub", "obj", w))
    peeled = peel(parts.edges)
    none = F.lit(None).cast("long")
    offers = peeled.removed.select("pred", F.col("obj").alias("id"), (F.col("sl") + F.col("w")).alias("offer"), F.lit(False).alias("blocked"))
    offers = offers.unionAll(peeled.remaining.select("pred", "obj", none, F.lit(True)))
    found = offers.groupBy("pred", "id").agg(F.max("offer").alias("offer"), F.max("blocked").alias("blocked"), none.alias("anc"), none.alias("d"), F.lit(False).alias("chained"))
    found = found.unionAll(parts.jumps.select("pred", "id", none, F.lit(False), "anc", "d", F.lit(True)))
    own = F.when(~F.coalesce("blocked", F.lit(False)), F.greatest("offer", "most", F.lit(0)))
    known = settle(
        parts.nodes.select("pred", "id", "most").join(found, ["id", "pred"], "left")
        .select("pred", "id", own.alias("lvl"), "anc", "d", F.coalesce("chained", F.lit(False)).alias("chained"))
    )
    junctions = known.where("not chained").select("pred", "id", F.col("lvl").cast(kind).alias("lvl"))
    chained = known.where("chained").select("pred", "id", "anc", "d").join(
        junctions.select("pred", F.col("id").alias("anc"), "lvl"), ["anc", "pred"], "left"
    ).select("pred", "id", (F.col("lvl") + F.col("d")).cast(kind).alias("lvl"))
    return junctions.unionByName(chained)


def capped_lengths(edges: DataFrame, k: int, on_finished: Callable[[list[tuple[str, int]]], None]) -> None:
    """Hand over ``(pred, longest)`` of every predicate with edges as soon as it is known: its longest walk, capped at ``k``.

    ``edges`` is ``(pred, sub, obj)``, a stored table, as it is read several times.  Every round drops the edges whose
    subject no remaining edge enters, which shortens the longest walk by one edge, so a predicate
    whose edges are gone after ``r`` rounds has one of ``r``.  Only what remains goes on to the next
    round.  Predicates shown to have a walk of ``k`` edges, as most with cycles or long chains soon are, leave early.
    """
    live, alive = edges.select("pred", "sub", "obj"), {r.pred for r in edges.select("pred").distinct().collect()}
    for r in range(1, k):
        if not alive:
            return
        entered = live.select("pred", F.col("obj").alias("sub")).distinct()
        live, left = _settle_preds(live.join(entered, ["sub", "pred"], "left_semi"))
        on_finished([(p, r) for p in sorted(alive - left)])
        alive = left
        if alive and r == _BEFORE_PROOF:
            proven = _with_walks(live, k - r)
            on_finished([(p, k) for p in sorted(proven)])
            alive, live = alive - proven, live.where(~F.col("pred").isin(sorted(proven)))
    on_finished([(p, k) for p in sorted(alive)])


def _settle_preds(df: DataFrame) -> tuple[DataFrame, set[str]]:
    """``settle(df)``, and the predicates that it has rows of, found by the same job."""
    seen = Observation(f"preds-{uuid.uuid4().hex[:8]}")
    table = settle(df.observe(seen, F.collect_set("pred").alias("preds")))
    return table, set(seen.get["preds"] or ())


def _with_walks(edges: DataFrame, length: int) -> set[str]:
    """Predicates in which going back from node to node, by one edge into each, takes ``length`` steps or more somewhere.

    These have a walk of that length; others may have one too.  Each step doubles the distance gone back.
    """
    back, preds = _settle_preds(edges.groupBy("pred", F.col("obj").alias("id")).agg(F.min("sub").alias("to")))
    span = 1
    while span < length and preds:
        further = back.select("pred", F.col("id").alias("to"), F.col("to").alias("next"))
        back, preds = _settle_preds(back.join(further, ["to", "pred"]).select("pred", "id", F.col("next").alias("to")))
        span *= 2
    return preds


def bounded_walk_lengths(edges: DataFrame, k: int) -> DataFrame:
    """Per predicate with edges: longest walk length capped at ``k``.

    Walks may repeat vertices, so any cycle gives ``k``.
    """
    rows: list[tuple[str, int]] = []
    capped_lengths(settle(edges.select("pred", "sub", "obj")), k, rows.extend)
    return edges.sparkSession.createDataFrame(rows, "pred string, longest int")


def bounded_walk_vertex_values(edges: DataFrame, k: int) -> DataFrame:
    """Per node: the longest walk of at most ``k`` edges ending there, all nodes starting at 0.

    Nodes on or downstream of a cycle get ``k``; otherwise ``min(k, level)``.
    """
    lv = peel(edges, max_rounds=k).levels()
    return lv.select("pred", "id", F.coalesce(F.least("lvl", F.lit(k)), F.lit(k)).cast("int").alias("val"))


def longest_path_up(edges: DataFrame) -> DataFrame:
    """Per node: edges of the longest path ending at it; null on or below a cycle."""
    return node_levels(edges).withColumnRenamed("lvl", "up")


def longest_path_down(edges: DataFrame) -> DataFrame:
    """Per node: edges of the longest path leaving it; null where a cycle is reachable."""
    return node_levels(reverse_edges(edges)).withColumnRenamed("lvl", "down")


def cyclic_predicates(edges: DataFrame, preds: DataFrame | None = None) -> DataFrame:
    """``(pred, cyclic)``; predicates in ``preds`` without edges are acyclic."""
    summary = exact_summary(edges).select("pred", "cyclic")
    if preds is None:
        return summary
    return preds.select("pred").distinct().join(summary, "pred", "left").select(
        "pred", F.coalesce("cyclic", F.lit(False)).alias("cyclic")
    )


def cycle_residue(edges: DataFrame) -> DataFrame:
    """Edges whose subject lies on a cycle or is reachable from one (its level is undefined)."""
    edges = settle(edges)
    lv = node_levels(edges).where(F.col("lvl").isNull()).select("pred", F.col("id").alias("sub"))
    return edges.join(lv, ["sub", "pred"], "left_semi").select("pred", "sub", "obj")


def acyclic_levels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(levels, acyclic preds)`` restricted to predicates without a cycle."""
    ex = exact_levels(edges)
    acyclic = ex.summary.where(~F.col("cyclic")).select("pred")
    lv = ex.levels.join(acyclic, "pred", "left_semi")
    return lv, acyclic


def topological_order(edges: DataFrame) -> DataFrame:
    """A topological position ``pos`` per node of every acyclic predicate.

    Nodes are ordered by ``(level, id)``; since every edge rises at least one
    level, ``pos(sub) < pos(obj)`` holds for every edge.
    """
    lv, _ = acyclic_levels(edges)
    return dense_index(lv, "pred", ["lvl", "id"], "pos").select("pred", "id", "pos")


def level_histogram(edges: DataFrame) -> DataFrame:
    """How many nodes sit at each level of each acyclic predicate."""
    lv, _ = acyclic_levels(edges)
    return lv.groupBy("pred", F.col("lvl").alias("level")).agg(F.count(F.lit(1)).alias("nodes"))


def edge_level_triplets(edges: DataFrame) -> DataFrame:
    """Each edge of an acyclic predicate with the levels of its two ends."""
    lv, acyclic = acyclic_levels(edges)
    e = edges.join(acyclic, "pred", "left_semi")
    src = lv.select("pred", F.col("id").alias("sub"), F.col("lvl").alias("sub_level"))
    dst = lv.select("pred", F.col("id").alias("obj"), F.col("lvl").alias("obj_level"))
    return e.join(src, ["sub", "pred"]).join(dst, ["obj", "pred"]).select(
        "pred", "sub", "obj", "sub_level", "obj_level"
    )


def longest_path_witness(edges: DataFrame) -> DataFrame:
    """One longest path per acyclic predicate, as the list of its nodes.

    Every node at level ``l > 0`` has a predecessor at level ``l - 1``; taking
    the smallest such one as its parent gives parent chains that drop one
    level per step.  From the smallest-id node of the top level, the chain
    down to level 0 is a longest path.  It is collected with pointer doubling:
    ``log2(length)`` self-joins of the parent table build jumps of 1, 2, 4, ...
    steps, and applying them in turn to the end node reaches every node of
    the chain, so the number of rounds grows with the logarithm of the depth.
    """
    lv, _ = acyclic_levels(edges)
    lv = cut(lv)
    src = lv.select("pred", F.col("id").alias("sub"), F.col("lvl").alias("sl"))
    dst = lv.select("pred", F.col("id").alias("obj"), F.col("lvl").alias("dl"))
    parent = (
        edges.join(src, ["sub", "pred"])
        .join(dst, ["obj", "pred"])
        .where(F.col("sl") == F.col("dl") - 1)
        .groupBy("pred", F.col("obj").alias("id"))
        .agg(F.min("sub").alias("to"))
    )
    jump = cut(parent)
    tops = lv.groupBy("pred").agg(F.max("lvl").alias("length"))
    end = (
        lv.join(tops, "pred")
        .where(F.col("lvl") == F.col("length"))
        .groupBy("pred")
        .agg(F.min("id").alias("id"))
    )
    chain = cut(end)
    depth = tops.agg(F.max("length")).collect()[0][0] or 0
    step = 1
    while step <= depth:
        reached = chain.join(jump, ["id", "pred"]).select("pred", F.col("to").alias("id"))
        chain = cut(chain.unionByName(reached).distinct())
        step *= 2
        if step <= depth:
            j2 = jump.alias("a").join(
                jump.alias("b"),
                (F.col("a.pred") == F.col("b.pred")) & (F.col("a.to") == F.col("b.id")),
            )
            jump = cut(j2.select(F.col("a.pred").alias("pred"), F.col("a.id").alias("id"), F.col("b.to").alias("to")))
    on_path = chain.join(lv, ["id", "pred"])
    return (
        on_path.groupBy("pred")
        .agg(F.sort_array(F.collect_list(F.struct("lvl", "id"))).alias("steps"))
        .join(tops, "pred")
        .select("pred", F.col("length").cast("int"), F.transform("steps", lambda s: s["id"]).alias("path"))
    )
