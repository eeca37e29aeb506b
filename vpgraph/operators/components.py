"""Connected components of undirected graphs held as edge tables.

Every round hooks each node to its smallest neighbour, follows the pointers to their
ends by doubling, and contracts the edges to the nodes found there.  At most half the
nodes are left after a round; no node's edges are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import settle, settle_counting


def connected_components(edges: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """The component of every node of ``edges``: ``(*by, node, component)``.

    ``a`` and ``b`` hold the two ends of an edge; rows with a null end are left
    out.  ``by`` names columns that keep graphs apart.  A component is named by
    its smallest node.  A node whose only edges are self-loops is a component of
    its own.  An empty table gives an empty result.
    """
    by = list(by)
    links = edges.select(*by, F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    rest, left = settle_counting(links.distinct(), "true")
    labels = None
    while labels is None or left:
        ends = rest.select(*by, "u", "v").unionAll(rest.select(*by, F.col("v").alias("u"), F.col("u").alias("v")))
        up = settle(ends.groupBy(*by, "u").agg(F.min("v").alias("m")).select(*by, "u", F.least("u", "m").alias("p")))
        # Most nodes are nobody's smallest neighbour; they only need the end that their own pointer leads to.
        inner, moved = settle_counting(up.join(up.select(*by, F.col("p").alias("u")).distinct(), [*by, "u"], "left_semi"), "u <> p")
        while moved:  # each step doubles the distance that a pointer spans
            further = inner.select(*by, F.col("u").alias("p"), F.col("p").alias("q"))
            step = inner.join(further, [*by, "p"]).select(*by, "u", F.col("q").alias("p"), (F.col("p") != F.col("q")).alias("moved"))
            inner, moved = settle_counting(step, "moved")
        up = settle(up.join(inner.select(*by, F.col("u").alias("p"), F.col("p").alias("q")), [*by, "p"]).select(*by, "u", F.col("q").alias("p")))
        if labels is None:
            labels = up.select(*by, F.col("u").alias("node"), F.col("p").alias("component"))
        else:
            step = up.select(*by, F.col("u").alias("component"), "p")
            labels = settle(
                labels.join(step, [*by, "component"], "left").select(*by, "node", F.coalesce("p", "component").alias("component"))
            )
        to_u = up.select(*by, "u", F.col("p").alias("pu"))
        to_v = up.select(*by, F.col("u").alias("v"), F.col("p").alias("pv"))
        rest, left = settle_counting(
            rest.join(to_u, [*by, "u"]).join(to_v, [*by, "v"]).where("pu <> pv")
            .select(*by, F.least("pu", "pv").alias("u"), F.greatest("pu", "pv").alias("v")).distinct(),
            "true",
        )
    return labels


def component_sizes(edges: DataFrame) -> DataFrame:
    """Every node's component within its predicate and the component's node count: ``(pred, id, component, size)``."""
    found = connected_components(edges, "sub", "obj", by=["pred"])
    sizes = settle(found.groupBy("pred", "component").agg(F.count(F.lit(1)).alias("size")))
    return found.join(sizes, ["pred", "component"]).select("pred", F.col("node").alias("id"), "component", "size")


def size_counts(components: DataFrame) -> DataFrame:
    """How many components have each size: ``(pred, size, components)``."""
    own = components.where(F.col("id") == F.col("component"))
    return own.groupBy("pred", "size").agg(F.count(F.lit(1)).alias("components"))
