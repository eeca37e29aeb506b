"""Joins and samples that stay within a stated size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` rows; it should be materialised."""
    return F.broadcast(table) if table.count() <= rows else table


def sample(table: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by the hash of ``key``, or all if there are fewer."""
    share = rows / max(1, table.count())
    return table if share >= 1 else table.where(F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30)))
