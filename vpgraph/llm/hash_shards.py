"""Shards of bounded size by extendible hashing.

A row's shard is named by the leading bits of its hash.  Only shards over the byte
limit are split on another bit, so sizes stay even whatever the data, and a shard
that fits keeps its rows when others grow.  All work is done by DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut

LIMIT = 64 << 20
_BITS = 64


def _prefix(depth: str) -> F.Column:
    return F.expr(f"case when {depth} = 0 then 0L else shiftrightunsigned(hash, {_BITS} - {depth}) end")


def shard_directory(rows: DataFrame, limit: int) -> DataFrame:
    """The shards that hold ``rows`` of ``(hash, bytes)``: ``(depth, prefix, shard_bytes, shard_rows)``.

    A shard is split while it is over ``limit`` and holds more than one row.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    found, low, high = None, 0, math.ceil(math.log2(max(1, total / limit))) + 3
    while True:
        high = min(high, _BITS)
        leaves = rows.groupBy(_prefix(str(high)).alias("hash")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
        prefix = F.expr(f"shiftrightunsigned(hash, {high} - depth)") if high < _BITS else _prefix("depth")
        nodes = levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == _BITS)
        nodes = cut(nodes.withColumn("fits", fits))
        # a shard is a node that fits below one that doesn't
        full = nodes.where("not fits").select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        shards = nodes.where("fits").join(full, ["depth", "prefix"], "left_semi")
        if low == 0:
            shards = shards.unionAll(nodes.where("fits and depth = 0"))
        found = shards if found is None else found.unionAll(shards)
        over = nodes.where(f"not fits and depth = {high}").select(F.col("prefix").alias("over"))
        if high == _BITS or over.isEmpty():
            return found.drop("fits")
        rows = rows.join(over, _prefix(str(high)) == F.col("over"), "left_semi")
        low, high = high, high + 4


def sharded(docs: DataFrame, id: str = "doc_id", text: str = "text", limit: int = LIMIT) -> DataFrame:
    """The shard of every row: ``(id, bytes, shard, shard_bytes)``.

    ``bytes`` is the length of the text in UTF-8 (null: 0), and ``shard`` the leading bits of
    the hashed id as a text of 0s and 1s.  No shard is over ``limit`` bytes unless it holds a
    single longer row.  Rows that share an id stay together, unless they alone are over the
    limit; then they are spread.  Null ids count as one id.  Other columns are not looked at.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    rows = cut(rows.withColumn("row", F.monotonically_increasing_id()))
    heavy = rows.groupBy("id").agg(F.sum("bytes").alias("all"), F.count("*").alias("n")).where(f"all > {limit} and n > 1")
    heavy = cut(heavy.select(F.col("id").alias("of")))
    hashed = F.when(F.col("spread").isNull(), F.xxhash64("id")).otherwise(F.xxhash64("id", "row"))
    rows = cut(rows.join(heavy.withColumn("spread", F.lit(True)), F.col("id").eqNullSafe(F.col("of")), "left").select("id", "bytes", hashed.alias("hash")))
    directory = cut(shard_directory(rows.select("hash", "bytes"), limit))
    depths = [r[0] for r in directory.select("depth").distinct().collect()]  # 65 at most
    asked = rows.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in depths]).cast("array<int>"))).withColumn("prefix", _prefix("depth"))
    name = F.expr("case when depth = 0 then '' else lpad(right(bin(prefix), depth), depth, '0') end")
    return asked.join(directory, ["depth", "prefix"]).select(F.col("id").alias(id), "bytes", name.alias("shard"), "shard_bytes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every row of ``documents``, by its id."""
    return sharded(spark.read.parquet(f"{data_dir}/documents.parquet"))
