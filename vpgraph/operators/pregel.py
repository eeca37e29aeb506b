"""A bulk-synchronous vertex program whose rules are Spark Column expressions.

This is the DataFrame form of the classic Pregel loop: every round, vertices
that changed in the previous round send messages along their out-edges, the
messages to one vertex are merged by an aggregate, and the vertex updates its
value.  All predicates run together (the vertex key is ``(pred, id)``).

Rules are given as functions of Columns, so they compile into the same
whole-stage-generated code as built-in expressions:

* ``send(src_value, weight, dst_value) -> Column``: the message to the edge's
  target, or null for none;
* ``merge(messages) -> Column``: an aggregate over the messages of one target
  (``F.max`` for max-plus programs);
* ``update(value, message) -> Column``: the target's new value.

Only vertices whose value changed send in the next round (semi-naive
evaluation); the loop stops when no value changes or after ``max_rounds``.
A vertex that no edge enters never changes, so its edges count in the first round only, and
the later rounds run on the rest of the graph, often a small part.  There, edges and vertices
lie in buckets of the same keys, and only messages move between tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..session import as_buckets, bucketed
from .edges import node_set

SendRule = Callable[[Column, Column, Column], Column]
MergeRule = Callable[[Column], Column]
UpdateRule = Callable[[Column, Column], Column]


def pregel(
    vertices: DataFrame,
    edges: DataFrame,
    send: SendRule,
    merge: MergeRule,
    update: UpdateRule,
    max_rounds: int,
    active: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a vertex program; returns ``(pred, id, val)`` after the last round.

    ``vertices``: ``(pred, id, val)`` initial values (null allowed).
    ``edges``: ``(pred, sub, obj)`` with an optional weight column ``w``
    (default 1).  ``active``: the vertices that send in the first round
    (default: all).  ``partitions``: how many parts the edges are dealt over
    (default: the session's number of shuffle partitions).
    """
    w = F.col("w") if "w" in edges.columns else F.lit(1)
    first = vertices.select("pred", "id", "val")
    if active is None:
        state = first.withColumn("changed", F.lit(True))
    else:
        flags = active.select("pred", "id", F.lit(True).alias("changed")).distinct()
        state = first.join(flags, ["pred", "id"], "left").fillna(False, ["changed"])
    if max_rounds < 1:
        return first
    spark = edges.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with ExitStack() as tables:

        def stored(df: DataFrame, key: str) -> tuple[DataFrame, str]:
            return tables.enter_context(as_buckets(df, "pred", key, partitions=parts))

        def after_round(step: DataFrame) -> tuple[DataFrame, DataFrame, int]:
            """The vertices in buckets and as plain files, which stay, and how many changed."""
            seen = Observation(f"round-{uuid.uuid4().hex[:8]}")
            table, path = stored(step.observe(seen, F.count_if("changed").alias("n")), "id")
            return table, spark.read.schema(table.schema).parquet(path), seen.get["n"] or 0

        e = tables.enter_context(bucketed(edges.select("pred", "sub", "obj", w.alias("w")), "pred", "sub", partitions=parts))
        state = tables.enter_context(bucketed(state, "pred", "id", partitions=parts))
        inner, _ = stored(e.join(e.select("pred", F.col("obj").alias("sub")).distinct(), ["pred", "sub"], "left_semi"), "sub")
        still_open = node_set(inner).withColumn("open", F.lit(True))
        state, files, changed = after_round(_round(state, e, send, merge, update).join(still_open, ["pred", "id"], "left"))
        if not changed or max_rounds == 1:
            return files.select("pred", "id", "val")
        settled = files.where("open is null").select("pred", "id", "val")
        state = state.where("open").drop("open")
        for _ in range(max_rounds - 1):
            state, files, changed = after_round(_round(state, inner, send, merge, update))
            if not changed:
                break
    return settled.unionByName(files.select("pred", "id", "val"))


def _round(state: DataFrame, edges: DataFrame, send: SendRule, merge: MergeRule, update: UpdateRule) -> DataFrame:
    """The vertices ``(pred, id, val, changed)`` after one more round."""
    src = state.where("changed").select("pred", F.col("id").alias("sub"), F.col("val").alias("src_val"))
    dst = state.select("pred", F.col("id").alias("obj"), F.col("val").alias("dst_val"))
    triplets = edges.join(src, ["pred", "sub"]).join(dst, ["pred", "obj"], "left")
    msgs = (
        triplets.select("pred", F.col("obj").alias("id"), send(F.col("src_val"), F.col("w"), F.col("dst_val")).alias("m"))
        .where("m is not null")
        .groupBy("pred", "id")
        .agg(merge(F.col("m")).alias("m"))
    )
    new = F.when(F.col("m").isNull(), F.col("val")).otherwise(update(F.col("val"), F.col("m")))
    return state.join(msgs, ["pred", "id"], "left").select("pred", "id", new.alias("val"), (~new.eqNullSafe(F.col("val"))).alias("changed"))
