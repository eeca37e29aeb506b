"""Running per-predicate counts over triples arriving as a stream of parquet files.

Two Structured Streaming queries share one file source:

* ``rows``: a plain ``groupBy(pred).count()`` of every arriving row;
* ``facts``: each row with both ends set yields one edge fact and two node
  facts; ``dropDuplicates`` keeps the first occurrence of each fact in the
  state store (keyed by the fact, so it spreads over all state partitions and
  no predicate lands on one task), and a ``groupBy(pred, kind).count()``
  counts the distinct edges and nodes.

Both run in complete mode and hand each micro-batch's full result to
``foreachBatch``, which writes it under ``<out>/<query>/batch=<id>``; a
replayed batch overwrites its own folder, so a restart from the checkpoints
never double counts.  ``read_predicate_counts`` joins the latest batches.

The facts seen so far are as many as the edges and nodes, so they are kept in RocksDB, on
the executors' disks and in a memory of fixed size, and not in the heap.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import both_ends
from ..sources.vp_store import _hadoop_path

TRIPLE_SCHEMA = T.StructType(
    [
        T.StructField("pred", T.StringType()),
        T.StructField("sub", T.LongType()),
        T.StructField("obj", T.LongType()),
    ]
)

_STATE = "spark.sql.streaming.stateStore"
#: A query keeps the settings that it was started with; one restarted from a checkpoint keeps the store named there.
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",  # takes a second look-up for every fact
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the length of a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def start_predicate_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two counting queries over parquet triples landing in ``source_dir``."""
    reader = spark.readStream.schema(TRIPLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    src = reader.parquet(source_dir)
    rows = src.groupBy("pred").agg(F.count(F.lit(1)).alias("n"))
    facts = (
        src.where(both_ends())
        .select(
            "pred",
            F.explode(
                F.array(
                    F.struct(F.lit("e").alias("kind"), F.col("sub").alias("a"), F.col("obj").alias("b")),
                    F.struct(F.lit("n").alias("kind"), F.col("sub").alias("a"), F.col("sub").alias("b")),
                    F.struct(F.lit("n").alias("kind"), F.col("obj").alias("a"), F.col("obj").alias("b")),
                )
            ).alias("f"),
        )
        .select("pred", "f.kind", "f.a", "f.b")
        .dropDuplicates(["pred", "kind", "a", "b"])
        .groupBy("pred", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    queries = []
    for name, df in (("rows", rows), ("facts", facts)):
        w = (
            df.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .foreachBatch(_batch_writer(f"{out_dir}/{name}"))
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        with _settings(spark, STATE_ON_DISK):
            queries.append(w.start())
    return queries


def _latest_batch(spark: SparkSession, path: str) -> str | None:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch="):
            ids.append(int(name.split("=", 1)[1]))
    return f"{path}/batch={max(ids)}" if ids else None


def read_predicate_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(pred, rows, edges, nodes)`` from the latest results of both queries."""
    rows_path = _latest_batch(spark, f"{out_dir}/rows")
    facts_path = _latest_batch(spark, f"{out_dir}/facts")
    if rows_path is None:
        return spark.createDataFrame([], "pred string, rows bigint, edges bigint, nodes bigint")
    rows = spark.read.parquet(rows_path).select("pred", F.col("n").alias("rows"))
    if facts_path is None:
        facts = spark.createDataFrame([], "pred string, edges bigint, nodes bigint")
    else:
        facts = (
            spark.read.parquet(facts_path)
            .groupBy("pred")
            .agg(
                F.sum(F.when(F.col("kind") == "e", F.col("n")).otherwise(0)).alias("edges"),
                F.sum(F.when(F.col("kind") == "n", F.col("n")).otherwise(0)).alias("nodes"),
            )
        )
    z = F.lit(0).cast("long")
    return rows.join(facts, "pred", "left").select(
        "pred",
        F.col("rows").cast("long"),
        F.coalesce(F.col("edges"), z).cast("long").alias("edges"),
        F.coalesce(F.col("nodes"), z).cast("long").alias("nodes"),
    )


def run_predicate_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available in ``source_dir`` and return the running counts."""
    for q in start_predicate_counts(spark, source_dir, out_dir, checkpoint_dir, files_per_batch, True):
        q.awaitTermination()
    return read_predicate_counts(spark, out_dir)
