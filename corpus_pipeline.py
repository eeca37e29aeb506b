"""From raw documents to packed training sequences, in stages that each keep their result.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vpgraph.llm.bounded import small_side
from vpgraph.llm.exact_dedup import exact_duplicates
from vpgraph.llm.jaccard_join import near_duplicates
from vpgraph.llm.packing import packed_documents
from vpgraph.llm.span_dedup import without_repeats
from vpgraph.llm.toxicity_neighbours import learn, score
from vpgraph.session import cut, work_dir

#: Ids of documents to leave out that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _except(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``ids``."""
    return docs.join(small_side(cut(ids), BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of 0.3 or more."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    rows = docs.select(F.col("doc_id").alias("id"), "text", rest)
    clean = score(rows, learn(rows, labels), keep=["text", "rest"]).where("score < 0.3")
    return clean.select([F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that have the same text, and one of repeated rows."""
    copies = cut(exact_duplicates(docs).where("not kept").select("doc_id", "keep_id"))
    left = _except(docs, copies.where("doc_id <> keep_id").select("doc_id"))
    repeated = copies.where("doc_id = keep_id").select("doc_id").distinct()
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return _except(left, repeated).unionAll(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return _except(docs, near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and leave out documents of which nothing is left; those that were empty stay."""
    left = without_repeats(docs, report="_removed").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where("text is null or text <> '' or _removed = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
