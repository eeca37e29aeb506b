"""The vertical-partition (VP) store: one parquet folder of ``(sub, obj)`` rows per predicate.

Layout::

    <root>/<predicate id>/part-*.parquet     columns sub BIGINT, obj BIGINT

or, as Spark's own partitioned tables have it::

    <root>/pred=<predicate id>/part-*.parquet

All readers take both.  In the second, filters on ``pred`` skip whole folders when the entire store is read.

In the first, the folder name is the predicate id text itself, but for signs that file systems or
readers give a meaning of their own; these are written as %XX.  Writers stage rows with one
distributed ``partitionBy`` write and then move the finished files into their
predicate folders, so a store of any size is written by a single Spark job and
a handful of file-system renames, never by one job per predicate.  Readers scan
all (or a chosen set of) folders in one job and take the predicate from each
file's folder name.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    BAD_SCHEMA,
    EMPTY,
    INTEGRAL_TYPES,
    INVALID_NULL,
    OK,
    UNREADABLE,
    both_ends,
    has_null_end,
)
from ..session import cut

EDGE_SCHEMA = T.StructType([T.StructField("sub", T.LongType()), T.StructField("obj", T.LongType())])

_STAGE_PREFIX = "_staging-"
_PARTITION = "pred="
#: Readers pass over names that start with _ or a dot.
_CODED = re.compile(r"^[_.]|[^\w .~+-]")


# --------------------------------------------------------------------------- file system


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _child(spark: SparkSession, parent: str, name: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(parent), name)


def _visible(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


@dataclass(frozen=True)
class VpFolder:
    pred: str
    path: str

    @property
    def is_partition(self) -> bool:
        return self.path.rsplit("/", 1)[-1].startswith(_PARTITION)


def list_vp_folders(spark: SparkSession, root: str) -> list[VpFolder]:
    """List the predicate folders of a store (metadata only, like partition discovery)."""
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        raise FileNotFoundError(f"VP store {root} does not exist")
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and _visible(name):
            out.append(VpFolder(unquote(name.removeprefix(_PARTITION)), status.getPath().toString()))
    return sorted(out, key=lambda f: f.pred)


def folder_name(pred: str) -> str:
    """The name of a predicate's folder."""
    return _CODED.sub(lambda sign: "".join(f"%{byte:02X}" for byte in sign.group().encode()), pred)


def folder_path(root: str, pred: str) -> str:
    return f"{root.rstrip('/')}/{folder_name(pred)}"


def _move_partition_output(spark: SparkSession, staged: str, root: str, column: str) -> list[str]:
    """Move the files of a ``partitionBy(column)`` output into ``root/<value>/``.

    Returns the predicate ids whose folders received files.
    """
    fs, stage_path = _hadoop_path(spark, staged)
    _, root_path = _hadoop_path(spark, root)
    fs.mkdirs(root_path)
    touched = []
    prefix = f"{column}="
    for status in fs.listStatus(stage_path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        value = unquote(name[len(prefix):])
        target = _child(spark, root, folder_name(value))
        fs.mkdirs(target)
        for part in fs.listStatus(status.getPath()):
            part_name = part.getPath().getName()
            if part.isFile() and _visible(part_name):
                fs.rename(part.getPath(), _child(spark, target.toString(), part_name))
        touched.append(value)
    fs.delete(stage_path, True)
    return touched


def write_into_folders(df: DataFrame, root: str) -> list[str]:
    """Append ``(pred, sub, obj)`` rows into the per-predicate folders of ``root``.

    One distributed write stages the rows partitioned by predicate; the finished
    files are then renamed into ``root/<pred>/``.  File names are unique, so
    existing files are never overwritten.  Returns the predicate ids written.
    """
    spark = df.sparkSession
    staged = f"{root.rstrip('/')}/{_STAGE_PREFIX}{uuid.uuid4().hex[:12]}"
    (
        df.select("pred", F.col("sub").cast("long"), F.col("obj").cast("long"))
        .hint("rebalance", F.col("pred"))  # few files per predicate, and several tasks for a large one
        .write.mode("errorifexists")
        .partitionBy("pred")
        .parquet(staged)
    )
    return _move_partition_output(spark, staged, root, "pred")


def write_empty_folder(spark: SparkSession, root: str, pred: str) -> None:
    """Create a predicate folder holding an empty ``(sub, obj)`` table."""
    spark.createDataFrame([], EDGE_SCHEMA).write.mode("overwrite").parquet(folder_path(root, pred))


def build_vp_store(triples: DataFrame, ids: DataFrame | None, root: str) -> list[str]:
    """Write raw triples as a VP store at ``root``: one folder per predicate id.

    ``triples`` holds ``(pred, sub, obj)``; every row is kept (repeats, null ends,
    self-loops).  ``ids`` optionally lists further predicate ids (column
    ``pred``, e.g. the dictionary) that get a folder with an empty table.
    Returns the ids of all folders of the store.
    """
    spark = triples.sparkSession
    written = set(write_into_folders(triples, root))
    if ids is not None:
        # Dictionary-sized: the ids without rows are few and named one by one.
        extra = ids.select("pred").distinct().join(triples.select("pred").distinct(), "pred", "left_anti")
        for row in extra.collect():
            write_empty_folder(spark, root, row.pred)
            written.add(row.pred)
    return sorted(written)


def write_partitioned_store(triples: DataFrame, root: str) -> None:
    """Write ``(pred, sub, obj)`` rows as a new table partitioned by predicate: one folder ``pred=<id>`` for each id with rows."""
    rows = triples.select("pred", F.col("sub").cast("long"), F.col("obj").cast("long"))
    rows.hint("rebalance", F.col("pred")).write.partitionBy("pred").parquet(root)


# --------------------------------------------------------------------------- readers


def _pred_from_file_path() -> F.Column:
    """The predicate id from the folder holding the file: decoded once for the URI, once for the folder's own name.

    Only names with signs of another meaning are decoded, since this runs for every row.
    """
    folder = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1)
    decode = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    coded = folder.contains("%") | folder.startswith(_PARTITION)
    return F.when(coded, decode(F.regexp_replace(decode(folder), f"^{_PARTITION}", ""))).otherwise(folder)


def read_vp(spark: SparkSession, root: str, pred: str) -> DataFrame:
    """Read one predicate's folder as ``(sub, obj)`` rows, by column name.

    A missing folder is an error; an empty table gives no rows.
    """
    path = next((f.path for f in list_vp_folders(spark, root) if f.pred == pred), None)
    if path is None:
        raise FileNotFoundError(f"no VP folder for predicate {pred!r} under {root}")
    df = spark.read.parquet(path)
    from .tables import require_columns

    require_columns(df, {"sub": INTEGRAL_TYPES, "obj": INTEGRAL_TYPES})
    return df.select(F.col("sub").cast("long").alias("sub"), F.col("obj").cast("long").alias("obj"))


def read_vp_folders(spark: SparkSession, folders: list[VpFolder]) -> DataFrame:
    """Scan the given folders in one job, tagging rows with their predicate id."""
    if not folders:
        return spark.createDataFrame([], "pred string, sub bigint, obj bigint")
    df = spark.read.schema(EDGE_SCHEMA).parquet(*[f.path for f in folders])
    return df.select(_pred_from_file_path().alias("pred"), "sub", "obj")


def read_vp_all(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole store in one scan as ``(pred, sub, obj)``; empty folders add no rows."""
    folders = list_vp_folders(spark, root)
    if folders and all(f.is_partition for f in folders):
        return spark.read.schema("pred string, sub bigint, obj bigint").parquet(root).select("pred", "sub", "obj")
    return read_vp_folders(spark, folders)


def vp_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One row per predicate folder, empty ones included: ``(pred, has_rows)``."""
    folders = list_vp_folders(spark, root)
    names = spark.createDataFrame([(f.pred,) for f in folders], "pred string")
    counted = read_vp_folders(spark, folders).groupBy("pred").agg(F.lit(True).alias("has_rows"))
    return names.join(counted, "pred", "left").select(
        "pred", F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows")
    )


# --------------------------------------------------------------------------- checks


def _folder_schema_status(spark: SparkSession, folder: VpFolder) -> str | None:
    """``BAD_SCHEMA`` / ``UNREADABLE`` from the footers of the folder's files, else None."""
    try:
        schema = spark.read.option("mergeSchema", True).parquet(folder.path).schema
    except Exception as exc:  # a file that is not parquet fails at footer reading
        msg = str(exc)
        if "UNABLE_TO_INFER_SCHEMA" in msg:
            return None  # a folder without data files is an empty table
        if "CANNOT_MERGE" in msg:
            return BAD_SCHEMA  # files of one folder disagree on a type
        return UNREADABLE
    fields = {f.name: f.dataType for f in schema.fields}
    for name in ("sub", "obj"):
        if name not in fields or not isinstance(fields[name], INTEGRAL_TYPES):
            return BAD_SCHEMA
    return None


def _trial(spark: SparkSession, folders: list[VpFolder]) -> set[str]:
    """Read every value of the folders; the predicates in which a column never has one."""
    values = F.bit_xor(F.xxhash64("sub", "obj")).alias("values")
    seen = read_vp_folders(spark, folders).groupBy("pred").agg(F.count("sub").alias("subs"), F.count("obj").alias("objs"), values)
    return {r.pred for r in seen.collect() if not r.subs or not r.objs}


def split_readable(spark: SparkSession, folders: list[VpFolder]) -> tuple[list[VpFolder], dict[str, str]]:
    """Separate folders that scan cleanly from those that do not.

    First tries one scan of all values; only if that fails is each folder
    read by itself to isolate the bad ones.  A missing column reads as nulls,
    so folders without any value in a column have their columns checked.
    """
    bad: dict[str, str] = {}
    try:
        empty = _trial(spark, folders)
        suspects = [f for f in folders if f.pred in empty]
    except Exception:
        suspects = folders
    for folder in suspects:
        status = _folder_schema_status(spark, folder)
        if status is None:
            try:
                _trial(spark, [folder])
            except Exception:
                status = UNREADABLE
        if status is not None:
            bad[folder.pred] = status
    return [f for f in folders if f.pred not in bad], bad


def validate_vp_store(spark: SparkSession, root: str) -> DataFrame:
    """Check every folder: readable, ``sub``/``obj`` integral columns, counts and a status.

    Columns: ``pred, rows, distinct_rows, null_end_rows, self_loop_rows, status``.
    The counts come from one scan of all well-formed folders.
    """
    folders = list_vp_folders(spark, root)
    good, bad = split_readable(spark, folders)
    rows = read_vp_folders(spark, good)
    # Exact distinct rows: aggregate repeats map-side first, then count per predicate.
    per_row = rows.groupBy("pred", "sub", "obj").agg(F.count(F.lit(1)).alias("n"))
    counts = per_row.groupBy("pred").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(has_null_end(), F.col("n")).otherwise(0)).alias("null_end_rows"),
        F.sum(F.when(F.col("sub") == F.col("obj"), F.col("n")).otherwise(0)).alias("self_loop_rows"),
    )
    names = spark.createDataFrame([(f.pred, bad.get(f.pred)) for f in folders], "pred string, bad string")
    z = F.lit(0).cast("long")
    joined = names.join(counts, "pred", "left")
    return joined.select(
        "pred",
        F.when(F.col("bad").isNull(), F.coalesce("rows", z)).alias("rows"),
        F.when(F.col("bad").isNull(), F.coalesce("distinct_rows", z)).alias("distinct_rows"),
        F.when(F.col("bad").isNull(), F.coalesce("null_end_rows", z)).alias("null_end_rows"),
        F.when(F.col("bad").isNull(), F.coalesce("self_loop_rows", z)).alias("self_loop_rows"),
        F.when(F.col("bad").isNotNull(), F.col("bad"))
        .when(F.coalesce("rows", z) == 0, F.lit(EMPTY))
        .when(F.col("null_end_rows") > 0, F.lit(INVALID_NULL))
        .otherwise(F.lit(OK))
        .alias("status"),
    )


# --------------------------------------------------------------------------- cleaning and merging


def split_null_ends(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split triples into ``(clean, quarantine)``: rows with both ends set, rows with a null end."""
    return triples.where(both_ends()), triples.where(has_null_end())


def quarantine_null_ends(triples: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows and null-end rows to two separate parquet tables; return both read back."""
    spark = triples.sparkSession
    clean, bad = split_null_ends(triples)
    clean.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def write_clean_store(triples: DataFrame, ids: DataFrame | None, root: str, quarantine_path: str) -> list[str]:
    """Rewrite triples as a clean store: distinct edges with both ends set, one folder per id.

    Null-end rows go to the quarantine table at ``quarantine_path``; ids with no
    clean edge (including dictionary-only ids) get an empty table.
    """
    spark = triples.sparkSession
    clean, bad = split_null_ends(triples)
    bad.write.mode("overwrite").parquet(quarantine_path)
    edges = clean.select("pred", "sub", "obj").distinct()
    written = set(write_into_folders(edges, root))
    every = triples.select("pred").distinct()
    if ids is not None:
        every = every.unionByName(ids.select("pred")).distinct()
    for row in every.collect():
        if row.pred not in written:
            write_empty_folder(spark, root, row.pred)
            written.add(row.pred)
    return sorted(written)


def merge_into_store(batch: DataFrame, root: str, quarantine_root: str, batch_id: str) -> list[str]:
    """Merge a batch of triples into a clean store with set semantics.

    Rows with a null end are written to ``quarantine_root/batch_id=<id>``
    (overwritten, so re-running a batch does not repeat them).  Of the other
    rows, only distinct edges not already stored in their predicate's folder
    are appended; re-running the batch therefore adds nothing.  Returns the
    predicate ids whose folders received rows.
    """
    spark = batch.sparkSession
    clean, bad = split_null_ends(batch)
    bad.write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/batch_id={batch_id}")
    incoming = clean.select("pred", "sub", "obj").distinct()
    touched = {r.pred for r in incoming.select("pred").distinct().collect()}
    folders = [f for f in list_vp_folders(spark, root) if f.pred in touched] if _exists(spark, root) else []
    if folders:
        stored = read_vp_folders(spark, folders)
        fresh = incoming.join(stored, ["pred", "sub", "obj"], "left_anti")
    else:
        fresh = incoming
    # Materialise before the files move: the anti-join reads the folders being appended to.
    return write_into_folders(cut(fresh), root)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    return _exists(spark, path)

