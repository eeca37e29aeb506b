"""Column expressions shared by the operators and report plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)

# Report status values.
OK = "OK"
CAPPED = "CAPPED"
CYCLIC = "CYCLIC"
EMPTY = "EMPTY"
INVALID_NULL = "INVALID_NULL"
UNREADABLE = "UNREADABLE"
BAD_SCHEMA = "BAD_SCHEMA"
SEED_ABSENT = "SEED_ABSENT"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("pred", T.StringType()),
        T.StructField("edges", T.LongType()),
        T.StructField("nodes", T.LongType()),
        T.StructField("longest_path", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


def has_null_end() -> Column:
    return F.col("sub").isNull() | F.col("obj").isNull()


def both_ends() -> Column:
    return F.col("sub").isNotNull() & F.col("obj").isNotNull()


def capped_status(length: Column, cap: int) -> Column:
    """``CAPPED`` when a bounded length reached its cap, else ``OK``."""
    return F.when(length == F.lit(cap), F.lit(CAPPED)).otherwise(F.lit(OK))


def report_row(pred: Column, edges: Column, nodes: Column, longest: Column, status: Column) -> list[Column]:
    """Project the five report columns with their report types."""
    return [
        pred.cast("string").alias("pred"),
        edges.cast("long").alias("edges"),
        nodes.cast("long").alias("nodes"),
        longest.cast("int").alias("longest_path"),
        status.cast("string").alias("status"),
    ]


# Rules of the max-plus vertex program used by the walk variants
# (a value travels along an edge gaining its weight; the larger value wins).
def send_if_longer(src: Column, weight: Column, dst: Column) -> Column:
    """Message ``src + weight`` when it beats the target's value (null = unreached)."""
    cand = src + weight
    return F.when(src.isNotNull() & (dst.isNull() | (cand > dst)), cand)


def keep_larger(value: Column, message: Column) -> Column:
    """Vertex update: the larger of the current value and the merged message."""
    return F.when(value.isNull(), message).when(message.isNull(), value).otherwise(F.greatest(value, message))
