"""Report each predicate folder once as it lands in a VP store, as a stream.

The stream watches the files of the store (``binaryFile`` source, file paths
only, contents never read) and, for every micro-batch, reports the predicate
folders that received files, using the batch report over exactly those
folders.  Rows go to an append-only report folder that is also the resume
state: a folder already reported is skipped, so a replayed batch or a restart
from the checkpoint never reports a predicate twice, and the order in which
folders arrive does not matter.  A folder is expected to land complete (for
example by an atomic rename).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.reports import BOUNDED, store_report
from ..sources.report_store import ReportSink

# The fixed schema of Spark's binaryFile source; streaming file sources need it stated.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def start_new_predicate_reports(
    spark: SparkSession,
    store_root: str,
    report_path: str,
    checkpoint_dir: str,
    done: DataFrame | None = None,
    method: str = BOUNDED,
    k: int | None = 20,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; each batch reports the folders that gained files."""
    root = store_root.rstrip("/")
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .load(f"{root}/*")
        .select("path")
    )

    def report_batch(batch: DataFrame, batch_id: int) -> None:
        folders = batch.select(F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("enc")).distinct()
        names = [r.pred for r in folders.select(F.url_decode(F.replace("enc", F.lit("+"), F.lit("%2B"))).alias("pred")).collect()]
        if names:
            store_report(spark, root, method, k=k, done=done, report_path=report_path, preds=names)

    w = (
        files.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(report_batch)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_stream_report(spark: SparkSession, report_path: str) -> DataFrame:
    return ReportSink(spark, report_path).read()
