"""Readers for the triple set, the predicate dictionary and the done-list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import INTEGRAL_TYPES


class SchemaError(ValueError):
    """A table lacks a required column or holds it with the wrong type."""


def require_columns(df: DataFrame, wanted: dict[str, tuple]) -> None:
    """Fail unless ``df`` has each named column with one of the allowed types."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, allowed in wanted.items():
        if name not in fields:
            raise SchemaError(f"missing column {name!r}; found {sorted(fields)}")
        if not isinstance(fields[name], allowed):
            raise SchemaError(f"column {name!r} has type {fields[name].simpleString()}")


def triples_from(df: DataFrame) -> DataFrame:
    """Check and normalise a triple DataFrame to ``(pred STRING, sub BIGINT, obj BIGINT)``.

    Columns are found by name; ``sub`` and ``obj`` must be integral (widened to
    64 bits, never narrowed).  Rows are kept as given, repeats and nulls included.
    """
    require_columns(df, {"pred": (T.StringType,), "sub": INTEGRAL_TYPES, "obj": INTEGRAL_TYPES})
    return df.select(
        F.col("pred").cast("string").alias("pred"),
        F.col("sub").cast("long").alias("sub"),
        F.col("obj").cast("long").alias("obj"),
    )


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """Read a parquet triple set with its schema checked (``pred, sub, obj``)."""
    return triples_from(spark.read.parquet(path))


def read_pred_dict(spark: SparkSession, path: str) -> DataFrame:
    """Read the predicate dictionary ``(pred, name)`` exactly as stored."""
    df = spark.read.parquet(path)
    require_columns(df, {"pred": (T.StringType,), "name": (T.StringType,)})
    return df.select("pred", "name")


def read_done_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a done-list: one ``value`` row per text line, kept byte for byte.

    A parquet table with a ``value`` column is read as is; any other path is
    read as a text file whose lines keep trailing spaces and carriage returns
    (only the line feed ends a line).
    """
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
        require_columns(df, {"value": (T.StringType,)})
        return df.select("value")
    return spark.read.option("lineSep", "\n").text(path).select("value")
