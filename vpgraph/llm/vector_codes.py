"""Vectors as short codes: each part of a vector is replaced by the number of its nearest codebook entry.

Components are integers, and so is all arithmetic on them, so the same table gives the same
codes on any cluster.  Dot products of all vectors with all entries are matrix products in
floating point, which stay exact because the integers are first broken into limbs small enough
for every sum of products to lie below 2^53.

A vector that is null, or has a component that is null, infinite, not a number or too large for
a 64-bit integer, gets no code.  Repeated rows are coded each time; with fewer rows than entries
the codebooks are shorter; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Labels with this share of all rows are few enough to broadcast.
HOT_LABELS = 1000


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float arrays whose sum, each taken ``bits`` higher than the one before, is ``values``; all but the last are in [0, 2^bits)."""
    found, reach = [], 1 << (bits - 1)
    while True:
        if values.size == 0 or (values.min() >= -reach and values.max() < reach):
            return [*found, values.astype(np.float64)]
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit integers; right whenever the result fits 64 bits."""
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            if (i + j) * bits < 64:
                total += (x @ y).astype(np.int64) << np.int64((i + j) * bits)
    return total


def distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of integer vectors from all entries, without rounding."""
    largest = max((int(abs(x).max()) for x in (vectors, entries) if x.size), default=0)
    if 4 * largest * largest * vectors.shape[1] < 1 << 63:
        squares = lambda x: (x * x).sum(axis=1)
        return squares(vectors)[:, None] - 2 * exact_products(vectors, entries.T) + squares(entries)[None, :]
    vectors, entries = vectors.astype(object), entries.astype(object)
    return np.stack([((vectors - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def _integers(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that can be coded, and their components as integers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.list_(pa.float64()))
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False).astype(float), nan=-1).astype(np.int64)
    width = int(lengths.max()) if len(lengths) else 0
    kept = np.flatnonzero((lengths == width) & (width > 0))
    flat = column.take(pa.array(kept)).flatten().to_numpy(zero_copy_only=False).reshape(-1, max(width, 1))
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(flat * scale)
        good = (np.abs(scaled) < 2.0**62).all(axis=1)
    return kept[good], scaled[good].astype(np.int64)


def _parts(vectors: np.ndarray, parts: int) -> Iterator[np.ndarray]:
    width = vectors.shape[1] // parts
    return (vectors[:, p * width : (p + 1) * width] for p in range(parts))


def _sums(codebooks, scale: int):
    """For each part and entry, how many parts are nearest to it and their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = codebooks.value
        totals: dict[tuple[int, int, int], list[int]] = {}
        for batch in batches:
            _, vectors = _integers(batch.column("vector"), scale)
            if not len(vectors):
                continue
            for p, part in enumerate(_parts(vectors, len(books))):
                nearest = distances(part, books[p]).argmin(axis=1)
                wide = part.astype(object) if len(part) and int(abs(part).max()) * len(part) >= 1 << 62 else part
                for entry in np.unique(nearest):
                    chosen = wide[nearest == entry]
                    for at, x in enumerate(chosen.sum(axis=0)):
                        slot = totals.setdefault((p, int(entry), at), [0, 0])
                        slot[0] += len(chosen)
                        slot[1] += int(x)
        if totals:
            keys = np.array(list(totals), np.int32).T
            found = [pa.array([n for n, _ in totals.values()], pa.int64()), pa.array([Decimal(x) for _, x in totals.values()], pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), *found], ["part", "entry", "at", "n", "total"])

    return run


def _codes(codebooks, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = codebooks.value
        for batch in batches:
            kept, vectors = _integers(batch.column("vector"), scale)
            if not len(vectors):
                continue
            codes, error = [], 0
            for p, part in enumerate(_parts(vectors, len(books))):
                far = distances(part, books[p])
                codes.append(far.argmin(axis=1).astype(np.uint8))
                error = error + far.min(axis=1)
            flat = np.stack(codes, axis=1).tobytes().hex()
            step = 2 * len(books)
            errors = [x if x < 1 << 63 else None for x in error.tolist()]
            chosen = pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(chosen), batch.column("label").take(chosen), pa.array([flat[i : i + step] for i in range(0, len(flat), step)], pa.string()), pa.array(errors, pa.int64())],
                ["id", "label", "code", "error"],
            )

    return run


def _first_vectors(rows: DataFrame, entries: int, scale: int) -> np.ndarray:
    """The vectors of the smallest ids among those that can be coded."""
    finite = F.expr(f"vector is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < {2.0**62 / scale!r}D)")
    chosen = rows.where(finite).select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()
    return _integers(chosen.column("vector"), scale)[1] if chosen.num_rows else np.zeros((0, 0), np.int64)


def fit(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> list[np.ndarray] | None:
    """A codebook for each part of the vectors of ``(id, vector)``, or None without any vector.

    Each starts as the vectors of the smallest ids; every round moves each entry to the mean,
    rounded down, of the parts nearest to it.  Only one sum per entry and component leaves a task.
    """
    if entries > 256:
        raise ValueError("codes have one byte a part, so a codebook has 256 entries at most")
    first = _first_vectors(rows, entries, scale)
    if not len(first):
        return None
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    books = [part.copy() for part in _parts(first, parts)]
    for _ in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast(books)
        sums = rows.select("vector").mapInArrow(_sums(shared, scale), "part int, entry int, at int, n long, total decimal(38, 0)")
        books = [book.copy() for book in books]
        for p, entry, at, n, total in sums.groupBy("part", "entry", "at").agg(F.sum("n"), F.sum("total")).collect():
            books[p][entry, at] = int(total) // n
        shared.unpersist()
    return books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components, by part, entry and place, in decimal with commas between."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def encode(rows: DataFrame, books: list[np.ndarray], scale: int = SCALE) -> DataFrame:
    """``(id, label, code, error)``: two hex digits for each part, and the squared distance between a vector and its code."""
    shared = rows.sparkSession.sparkContext.broadcast(books)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.select("id", "label", "vector").mapInArrow(_codes(shared, scale), f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors of all rows of the same label together; rows without a label are one group.

    Sums of labels with a large share of the rows are broadcast, so their rows never meet in one task.
    """
    codes = cut(codes)
    sums = cut(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")))
    hot = F.col("n") * HOT_LABELS >= codes.count()
    few, many = sums.where(hot).drop("n"), sums.where(~hot).drop("n")
    to = lambda side: codes["label"].eqNullSafe(side["label"])
    near = codes.join(F.broadcast(few), to(few)).select(codes["*"], "label_error")
    if many.isEmpty():
        return near
    rest = codes.join(F.broadcast(few), to(few), "left_anti")
    return near.unionAll(rest.join(many, rest["label"].eqNullSafe(many["label"])).select(rest["*"], "label_error"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings``, with the error of each and of its label, and a checksum of the codebooks."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    books = fit(rows)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    return with_label_errors(encode(rows, books)).select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
