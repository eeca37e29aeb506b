"""Edge-set operators over triples ``(pred, sub, obj)`` of all predicates at once.

Every operator works on the whole triple set and groups by ``pred``; nothing
is done one predicate at a time.  ``E(P)`` below is the set of distinct
``(sub, obj)`` pairs of predicate P whose ends are both non-null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import both_ends, has_null_end
from ..session import cut


def distinct_edges(triples: DataFrame) -> DataFrame:
    """``E(P)`` for every predicate: full-row de-duplication, null ends dropped.

    Projects ``(pred, sub, obj)`` before ``distinct`` so extra columns cannot
    inflate the edge count; the distinct runs as a map-side partial aggregate
    followed by one shuffle on the full row.
    """
    return triples.select("pred", "sub", "obj").where(both_ends()).distinct()


def node_set(edges: DataFrame) -> DataFrame:
    """Distinct nodes ``(pred, id)`` of each predicate: subjects and objects of its edges."""
    ends = edges.select("pred", F.explode(F.array("sub", "obj")).alias("id"))
    return ends.distinct()


def to_edges(edges: DataFrame, weight: int = 1) -> DataFrame:
    """Weighted edges ``(pred, sub, obj, w)`` with a constant weight."""
    return edges.select("pred", "sub", "obj", F.lit(weight).cast("int").alias("w"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ends of every edge."""
    return edges.select("pred", F.col("obj").alias("sub"), F.col("sub").alias("obj"))


def self_loops(edges: DataFrame) -> DataFrame:
    """Distinct self-loops ``(pred, id)``."""
    return edges.where(F.col("sub") == F.col("obj")).select("pred", F.col("sub").alias("id")).distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Adjacency lists ``(pred, sub, objs)`` with the distinct objects sorted ascending.

    The list of one subject is the output row itself, so its size is the
    subject's out-degree.
    """
    return edges.groupBy("pred", "sub").agg(F.sort_array(F.collect_list("obj")).alias("objs"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("pred", F.col("sub").alias("id")).agg(F.count(F.lit(1)).alias("out_deg"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("pred", F.col("obj").alias("id")).agg(F.count(F.lit(1)).alias("in_deg"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every node over distinct edges.

    Each edge contributes one ``(sub, +1 out)`` and one ``(obj, +1 in)``
    record; a single aggregation (partial sums before the shuffle, so a hub
    costs one record per map task) gives both degrees.
    """
    recs = edges.select(
        "pred",
        F.explode(
            F.array(
                F.struct(F.col("sub").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("obj").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("r"),
    )
    return recs.groupBy("pred", F.col("r.id").alias("id")).agg(
        F.sum("r.o").cast("long").alias("out_deg"), F.sum("r.i").cast("long").alias("in_deg")
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many nodes have each out-degree and in-degree: ``(pred, degree, out_nodes, in_nodes)``."""
    deg = node_degrees(edges).groupBy("pred", "out_deg", "in_deg").agg(F.count(F.lit(1)).alias("n"))
    either = deg.select(
        "pred",
        F.explode(
            F.array(
                F.struct(F.col("out_deg").alias("degree"), F.col("n").alias("o"), F.lit(0).cast("long").alias("i")),
                F.struct(F.col("in_deg").alias("degree"), F.lit(0).cast("long").alias("o"), F.col("n").alias("i")),
            )
        ).alias("r"),
    )
    return either.groupBy("pred", F.col("r.degree").alias("degree")).agg(
        F.sum("r.o").alias("out_nodes"), F.sum("r.i").alias("in_nodes")
    )


def top_in_degree_nodes(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the most incoming edges per predicate, ties by smaller id.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per predicate.
    """
    deg = in_degrees(edges)
    w = Window.partitionBy("pred").orderBy(F.col("in_deg").desc(), F.col("id").asc())
    ranked = deg.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("pred", F.col("rank").cast("int"), "id", "in_deg")


def max_node(edges: DataFrame) -> DataFrame:
    """Largest node id per predicate."""
    return edges.groupBy("pred").agg(F.greatest(F.max("sub"), F.max("obj")).alias("max_node"))


def predicate_stats(triples: DataFrame) -> DataFrame:
    """Per predicate: raw rows, distinct edges, distinct nodes and largest node id."""
    rows = triples.groupBy("pred").agg(F.count(F.lit(1)).alias("rows"))
    edges = distinct_edges(triples)
    e = edges.groupBy("pred").agg(
        F.count(F.lit(1)).alias("edges"), F.greatest(F.max("sub"), F.max("obj")).alias("max_node")
    )
    n = node_set(edges).groupBy("pred").agg(F.count(F.lit(1)).alias("nodes"))
    z = F.lit(0).cast("long")
    return (
        rows.join(e, "pred", "left")
        .join(n, "pred", "left")
        .select(
            "pred",
            "rows",
            F.coalesce("edges", z).alias("edges"),
            F.coalesce("nodes", z).alias("nodes"),
            F.col("max_node").cast("long"),
        )
    )


def edge_and_node_counts(edges: DataFrame) -> DataFrame:
    """``(pred, edges, nodes)`` of predicates with at least one edge."""
    e = edges.groupBy("pred").agg(F.count(F.lit(1)).alias("edges"))
    n = node_set(edges).groupBy("pred").agg(F.count(F.lit(1)).alias("nodes"))
    return e.join(n, "pred")


def approx_node_counts(triples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each predicate's node count (no shuffle of the nodes).

    ``rsd`` is the target relative standard deviation; at 0.01 nearly all
    estimates fall within 5% of the exact count.
    """
    ends = triples.where(both_ends()).select("pred", F.explode(F.array("sub", "obj")).alias("id"))
    est = ends.groupBy("pred").agg(F.approx_count_distinct("id", rsd).cast("double").alias("nodes_est"))
    return triples.select("pred").distinct().join(est, "pred", "left").select(
        "pred", F.coalesce("nodes_est", F.lit(0.0)).alias("nodes_est")
    )


def approx_edge_counts(triples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each predicate's distinct edge count."""
    pair = F.xxhash64("sub", "obj")
    est = (
        triples.where(both_ends())
        .groupBy("pred")
        .agg(F.approx_count_distinct(pair, rsd).cast("double").alias("edges_est"))
    )
    return triples.select("pred").distinct().join(est, "pred", "left").select(
        "pred", F.coalesce("edges_est", F.lit(0.0)).alias("edges_est")
    )


def dense_index(df: DataFrame, group: str, order: list[str], name: str = "idx") -> DataFrame:
    """Add a dense 0-based position within each ``group``, in ``order``.

    A plain ``row_number`` over ``Window.partitionBy(group)`` sorts a whole
    group in one task, which fails when one predicate holds a third of the
    rows.  Instead the rows are range-partitioned on ``(group, *order)``, each
    range numbers its own rows, and per-range offsets (one row per range and
    group) are summed and added back.  The numbered rows are materialised once:
    range bounds come from a sample, so a second evaluation could cut elsewhere.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, *order).withColumn("_range", F.spark_partition_id())
    local = cut(
        ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range", group).orderBy(*order)) - 1)
    )
    sizes = local.groupBy("_range", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One offset row per (range, group): at most ranges + groups rows.
    return local.join(F.broadcast(offsets), ["_range", group]).select(
        *[c for c in df.columns], (F.col("_off") + F.col("_local")).cast("long").alias(name)
    )


def vertex_index(edges: DataFrame) -> DataFrame:
    """Dense 0-based index of each predicate's nodes in ascending id order."""
    return dense_index(node_set(edges), "pred", ["id"], "idx")


def null_end_rows(triples: DataFrame) -> DataFrame:
    """Rows with a null subject or object, as given."""
    return triples.where(has_null_end())


def filled_vertex_ranges(edges: DataFrame) -> DataFrame:
    """Vertex set of each predicate: its edge ends plus every id from 0 to its largest id.

    Node ids are sparse 64-bit integers, so the filler ids are returned as
    ranges rather than one row each: ``(pred, id_from, id_to, isolated)``.
    Every edge end is a one-id range with ``isolated`` false; the ids between
    consecutive ends (and from 0 up to the smallest end) form ranges with
    ``isolated`` true.  The output has at most two rows per node.  Consecutive
    ends come from the skew-safe dense index, not a window over a predicate.
    """
    nodes = node_set(edges)
    ranked = dense_index(nodes, "pred", ["id"], "idx")
    successor = ranked.select("pred", (F.col("idx") - 1).alias("idx"), F.col("id").alias("next_id"))
    pairs = ranked.join(successor, ["pred", "idx"])
    between = pairs.select(
        "pred",
        F.greatest(F.col("id") + 1, F.lit(0)).alias("id_from"),
        (F.col("next_id") - 1).alias("id_to"),
    )
    first = nodes.groupBy("pred").agg(F.min("id").alias("lo")).select(
        "pred", F.lit(0).cast("long").alias("id_from"), (F.col("lo") - 1).alias("id_to")
    )
    gaps = between.unionByName(first).where(F.col("id_from") <= F.col("id_to")).withColumn("isolated", F.lit(True))
    ends = nodes.select("pred", F.col("id").alias("id_from"), F.col("id").alias("id_to"), F.lit(False).alias("isolated"))
    return ends.unionByName(gaps)
