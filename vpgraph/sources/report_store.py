"""Report storage: an append-only parquet folder keyed by predicate, plus CSV export and upsert."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import REPORT_COLUMNS, REPORT_SCHEMA
from .vp_store import path_exists

_STORED = T.StructType([*REPORT_SCHEMA.fields, T.StructField("version", T.LongType())])

class ReportSink:
    """A report folder that rows are appended to.

    Appends never rewrite or drop earlier files; each append is one Spark
    write, committed atomically, so a row that was saved survives any later
    failure.  The set of predicates already present is the resume state.
    Of a predicate's rows, readers see those of its latest version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def append(self, df: DataFrame, version: int = 0) -> None:
        df.select(*REPORT_COLUMNS, F.lit(version).cast("long").alias("version")).write.mode("append").parquet(self.path)

    def append_rows(self, rows: list[tuple]) -> None:
        self.append(self.spark.createDataFrame(rows, REPORT_SCHEMA))

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        rows = self.spark.read.schema(_STORED).parquet(self.path)
        latest = F.max(F.coalesce("version", F.lit(0))).over(Window.partitionBy("pred"))
        return rows.withColumn("latest", latest).where("coalesce(version, 0) = latest").select(*REPORT_COLUMNS)

    def reported_preds(self) -> set[str]:
        """Predicates already in the report (one small row each)."""
        return {r.pred for r in self.read().select("pred").distinct().collect()}


def export_report_csv(df: DataFrame, path: str) -> None:
    """Write a report as a CSV folder with a header line; a null becomes an empty field."""
    df.select(*REPORT_COLUMNS).write.mode("overwrite").option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report back with the report types (pred stays text)."""
    return spark.read.schema(REPORT_SCHEMA).option("header", True).csv(path)


def upsert_report(spark: SparkSession, path: str, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` report rows into the report at ``path``, keyed by ``pred``.

    Fresh rows are appended as a later version and hide the earlier rows of their
    predicates; nothing already written is touched.  Merging the same rows again changes
    nothing that a reader sees.
    """
    sink = ReportSink(spark, path)
    sink.append(fresh, version=time.time_ns())
    return sink.read()
