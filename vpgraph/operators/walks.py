"""Seeded and potential walks: frontier loops and vertex programs over all predicates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import keep_larger, send_if_longer
from ..session import bucketed, cut, settle, settle_counting
from .edges import max_node, node_set
from .peeling import exact_levels, jump_chains
from .pregel import pregel


def max_id_seeds(edges: DataFrame) -> DataFrame:
    """The largest node id of each predicate, as its seed ``(pred, id)``."""
    return max_node(edges).select("pred", F.col("max_node").alias("id"))


def fixed_seeds(edges: DataFrame, seed: int) -> DataFrame:
    """``(pred, id)`` for each predicate in which ``seed`` is a node."""
    return node_set(edges).where(F.col("id") == F.lit(seed).cast("long"))


def frontiers(edges: DataFrame, seeds: DataFrame, k: int) -> Iterator[DataFrame]:
    """For ``r`` from 0 to ``k``: the nodes ``(pred, id)`` that end a walk of exactly ``r`` edges from a seed, while there are any.

    The edges are stored once, in buckets, so that a round moves only the nodes found in the round before.
    """
    frontier, left = settle_counting(seeds.select("pred", "id"), "true")
    with bucketed(edges.select("pred", "sub", "obj"), "pred", "sub") as e:
        for r in range(k + 1):
            if not left:
                return
            yield frontier
            if r < k:
                step = frontier.withColumnRenamed("id", "sub").join(e, ["pred", "sub"]).select("pred", F.col("obj").alias("id"))
                frontier, left = settle_counting(step.distinct(), "true")


def seeded_walk_values(edges: DataFrame, seeds: DataFrame, k: int) -> DataFrame:
    """Per node: the greatest length of a walk of at most ``k`` edges from its predicate's seed.

    That is the last of the ``frontiers`` that holds the node; nodes never reached give no row.
    """
    parts = [nodes.withColumn("val", F.lit(r)) for r, nodes in enumerate(frontiers(edges, seeds, k))]
    if not parts:
        return seeds.select("pred", "id", F.lit(0).alias("val")).limit(0)
    return reduce(DataFrame.unionByName, parts).groupBy("pred", "id").agg(F.max("val").cast("int").alias("val"))


def reachable_edges(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Edges whose subject is reachable from the predicate's seed, to a fixpoint.

    A node with a single in-edge is reached exactly if the junction above its chain is.  So the
    search goes from junction to junction (seeds, sources and nodes with several in-edges), and
    a chain of any length takes one round after its shortcuts are known.
    """
    e = cut(edges.select("pred", "sub", "obj").join(seeds.select("pred").distinct(), "pred", "left_semi"))
    chained = jump_chains(e.withColumn("w", F.lit(1)), seeds.select("pred", "id"))
    above = chained.select("pred", F.col("id").alias("sub"), "anc", F.lit(True).alias("inside"))
    start = F.when(F.col("inside"), F.col("anc")).otherwise(F.col("sub"))
    hops = e.join(chained.select("pred", F.col("id").alias("obj")), ["pred", "obj"], "left_anti").join(above, ["pred", "sub"], "left")
    hops = cut(hops.select("pred", start.alias("sub"), "obj").where("sub is not null").distinct())
    frontier = cut(seeds.select("pred", "id"))
    visited = [frontier]
    while True:
        step = frontier.withColumnRenamed("id", "sub").join(hops, ["pred", "sub"]).select("pred", F.col("obj").alias("id")).distinct()
        frontier = cut(step.join(reduce(DataFrame.unionByName, visited), ["pred", "id"], "left_anti"))
        if frontier.isEmpty():
            break
        visited.append(frontier)
        if len(visited) == 16:  # keeps the plan short
            visited = [cut(reduce(DataFrame.unionByName, visited))]
    junctions = reduce(DataFrame.unionByName, visited)
    inside = chained.join(junctions.withColumnRenamed("id", "anc"), ["pred", "anc"], "left_semi").select("pred", "id")
    return e.join(junctions.unionByName(inside).withColumnRenamed("id", "sub"), ["pred", "sub"], "left_semi")


def seeded_longest_paths(edges: DataFrame, seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Longest paths from a seed, to a fixpoint, refusing cycles reachable from it.

    Returns ``(values, outcome)``: ``values`` is ``(pred, id, val)`` for every
    node reachable from the seed (seed included, ``val`` 0) of predicates with
    no reachable cycle; ``outcome`` is ``(pred, cyclic, longest)`` for every
    predicate with a seed.  The reachable subgraph has the seed as its only
    source, so a node's exact level is its longest distance from the seed.
    """
    exact = exact_levels(cut(reachable_edges(edges, seeds)))
    status = cut(exact.summary)
    outcome = (
        seeds.select("pred")
        .join(status, "pred", "left")
        .select(
            "pred",
            F.coalesce("cyclic", F.lit(False)).alias("cyclic"),
            F.when(F.col("cyclic").isNull(), F.lit(0)).when(~F.col("cyclic"), F.col("longest")).cast("int").alias("longest"),
        )
    )
    ok = outcome.where(~F.col("cyclic")).select("pred")
    lv = exact.levels.join(ok, "pred", "left_semi")
    seed_only = seeds.select("pred", "id", F.lit(0).alias("lvl")).join(ok, "pred", "left_semi")
    values = lv.unionByName(seed_only).groupBy("pred", "id").agg(F.max("lvl").cast("int").alias("val"))
    return values, outcome


def potential_walk(edges: DataFrame, k: int) -> DataFrame:
    """Max-plus walk with start potentials: each node starts at its own id, +1 per edge, at most ``k`` edges.

    Runs the vertex program with ``send = src + 1 if it beats dst``,
    ``merge = max``, ``update = max``.  After ``r`` rounds a node's value is
    the best over walks of at most ``r`` edges ending there; only improved
    nodes send, which gives the same values as re-sending from all.
    """
    edges = settle(edges)
    v = node_set(edges).select("pred", "id", F.col("id").cast("long").alias("val"))
    return pregel(v, edges, send_if_longer, F.max, keep_larger, k)


def bounded_walk_program(edges: DataFrame, k: int) -> DataFrame:
    """All-source longest walk of at most ``k`` edges, as a vertex program (every node starts at 0)."""
    edges = settle(edges)
    v = node_set(edges).select("pred", "id", F.lit(0).alias("val"))
    return pregel(v, edges, send_if_longer, F.max, keep_larger, k).select(
        "pred", "id", F.col("val").cast("int").alias("val")
    )
