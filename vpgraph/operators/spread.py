"""Joins whose common keys don't gather in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut

#: Keys with at least one in so many rows are broadcast; there are at most so many.
HOT = 1000


def spread_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows.join(lookup, keys, how)`` for a ``lookup`` with one row for each key; ``how`` is inner or left.

    Rows of common keys stay where they are and meet a broadcast part of ``lookup``; only the rest
    are shuffled.  ``rows`` is read three times, so it should be a stored table.
    """
    keys = list(keys)
    counts = cut(rows.groupBy(*keys).agg(F.count("*").alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = cut(counts.where(F.col("_n") * HOT >= total).select(*keys))
    near = rows.join(F.broadcast(hot), keys, "left_semi").join(F.broadcast(lookup.join(F.broadcast(hot), keys, "left_semi")), keys, how)
    return near.unionByName(rows.join(F.broadcast(hot), keys, "left_anti").join(lookup, keys, how))


def large_keys(rows: DataFrame, keys: Sequence[str], least: int) -> DataFrame | None:
    """The keys with at least ``least`` rows, or None if there are none.

    These are the ``HOT`` largest if there are more; any other then has less than one in ``HOT`` of
    all rows.  The column ``parts`` says over how many parts of about ``least`` rows a key should be dealt.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") >= least)
    found = counts.select(*keys, F.ceil(F.col("_n") / least).cast("int").alias("parts"), "_n").orderBy(F.desc("_n")).limit(HOT).drop("_n")
    few = found.collect()
    return rows.sparkSession.createDataFrame(few, found.schema) if few else None


def in_parts(rows: DataFrame, large: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """``rows`` with a column ``part``: rows of a large key are dealt by their value of ``by``, all others have part 0."""
    part = F.coalesce(F.pmod(F.xxhash64(by), F.col("parts")), F.lit(0)).cast("int")
    return rows.join(F.broadcast(large), list(keys), "left").withColumn("part", part).drop("parts")


def repeated(lookup: DataFrame, large: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``lookup`` with each row of a large key once for every ``part`` of it."""
    last = F.coalesce("parts", F.lit(1)) - 1
    return lookup.join(F.broadcast(large), list(keys), "left").withColumn("part", F.explode(F.sequence(F.lit(0), last))).drop("parts")
