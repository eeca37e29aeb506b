"""Estimated edge and node counts that are kept up to date as batches arrive.

For each predicate, a sketch of its edges and one of its nodes are stored after every batch.
Sketches can be merged, and rows that arrive again change nothing, so a batch is read once and
earlier rows never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import both_ends
from ..sources.vp_store import path_exists

#: Two to this power registers a sketch: nearly all estimates are within 1 per cent, at 32 kB or less each.
REGISTERS = 15


def sketches(triples: DataFrame) -> DataFrame:
    """``(pred, edges, nodes)``: sketches of the distinct edges and nodes of each predicate; rows with a null end only name theirs."""
    ends = F.when(both_ends(), F.array("sub", "obj")).otherwise(F.array(F.lit(None).cast("long")))
    rows = triples.select("pred", F.when(both_ends(), F.xxhash64("sub", "obj")).alias("edge"), F.posexplode(ends).alias("at", "node"))
    return rows.groupBy("pred").agg(
        F.hll_sketch_agg(F.when(F.col("at") == 0, F.col("edge")), F.lit(REGISTERS)).alias("edges"), F.hll_sketch_agg("node", F.lit(REGISTERS)).alias("nodes")
    )


def _folder(path: str, batch: int) -> str:
    return f"{path.rstrip('/')}/batch={batch}"


def add_batch(triples: DataFrame, path: str, batch: int) -> DataFrame:
    """Merge a batch into the sketches stored below ``path``, and return the estimates after it.

    Batches are numbered from 0 without gaps; adding the last one again replaces it.
    """
    spark, now = triples.sparkSession, sketches(triples)
    if batch:
        if not path_exists(spark, _folder(path, batch - 1)):
            raise ValueError(f"batch {batch - 1} has to be added before batch {batch}")
        both = spark.read.parquet(_folder(path, batch - 1)).unionByName(now)
        now = both.groupBy("pred").agg(F.hll_union_agg("edges").alias("edges"), F.hll_union_agg("nodes").alias("nodes"))
    now.write.mode("overwrite").parquet(_folder(path, batch))
    return estimates(spark, path, batch)


def estimates(spark: SparkSession, path: str, batch: int) -> DataFrame:
    """``(batch, pred, edges_est, nodes_est, store_nodes_est)`` after a batch; the last counts the nodes of all predicates together."""
    stored = spark.read.parquet(_folder(path, batch))
    count = lambda c: F.hll_sketch_estimate(c).cast("double")
    whole = stored.agg(count(F.hll_union_agg("nodes")).alias("store_nodes_est"))
    return stored.select(F.lit(batch).alias("batch"), "pred", count("edges").alias("edges_est"), count("nodes").alias("nodes_est")).crossJoin(F.broadcast(whole))
