"""Session-level helpers: shared work folders and lineage cutting.

Iterative graph jobs cut their lineage with reliable checkpoints and write
intermediate stores (VP folders, report tables) next to them.  Both live under
the folder the cluster names in ``spark.checkpoint.dir`` so that they survive
the loss of any executor.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it when needed.

    Reads ``spark.checkpoint.dir``.  A local-mode session without it gets a
    fresh temporary folder; a cluster session without it is an error, because
    a machine-local folder would not survive an executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) so iterative jobs can cut their lineage"
            )
        configured = tempfile.mkdtemp(prefix="vpgraph-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for tables written by a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/vpgraph-work/{name}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and drop its lineage.

    The result keeps the partitioning of ``df`` and also the planner's guess of its size.
    A loop that joins a table with itself squares that guess every round; use ``settle`` there.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back, so that its size is that of its files."""
    path = work_dir(df.sparkSession, "round")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settle_counting(df: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """``settle(df)``, and how many of its rows meet ``condition``, found by the same job."""
    seen = Observation(f"round-{uuid.uuid4().hex[:8]}")
    table = settle(df.observe(seen, F.count_if(F.expr(condition)).alias("n")))
    return table, seen.get["n"] or 0


def dealt(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals it over the tasks instead of sending all of it through the driver.

    Node ids shrink so well in files that Spark takes tables of millions of rows for small ones
    and would broadcast them, once in every round of a loop.
    """
    return df.hint("merge")


@contextmanager
def bucketed(df: DataFrame, *keys: str, partitions: int | None = None) -> Iterator[DataFrame]:
    """``df`` stored in ``partitions`` buckets of ``keys`` for the length of a ``with`` block.

    Joins and groupings on exactly these keys read the buckets as they lie, without moving the
    rows, however often they run.  By default there are as many buckets as shuffle partitions.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with as_buckets(df.repartition(parts, *keys), *keys, partitions=parts) as (table, _):
        yield table


@contextmanager
def as_buckets(df: DataFrame, *keys: str, partitions: int) -> Iterator[tuple[DataFrame, str]]:
    """``bucketed`` for rows that a join or grouping has already dealt by ``keys``; also gives the folder of the files, which stay."""
    spark = df.sparkSession
    name, path = f"buckets_{uuid.uuid4().hex[:12]}", work_dir(spark, "buckets")
    df.write.bucketBy(partitions, *keys).sortBy(*keys).option("path", path).option("compression", "zstd").saveAsTable(name)
    try:
        yield spark.table(name), path
    finally:
        spark.sql(f"drop table if exists {name}")
