"""Exact duplicates by an exchange of compressed fingerprints.

Each sender (about one partition of rows) sorts the 48-bit fingerprints of its texts
and sends every owner of a stretch of the hash space that stretch, Golomb-coded.  An
owner answers each sender with a bitmap of the fingerprints that others hold as well.
Only texts of such suspects are then shuffled and compared byte by byte, so the texts
of a corpus without copies never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut

BITS = 48
#: Rows of one sender, and fingerprints of one owner on average, at most.
SENDER_ROWS, OWNER_ROWS = 1_000_000, 4_000_000
#: Suspect fingerprints (eight bytes each) that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct integers as Golomb-Rice codes of their gaps: all quotients in unary, then all remainders."""
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.int64)
    width = max(0, int(gaps.mean()).bit_length() - 1)
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.ones(ends[-1], np.uint8)
    unary[ends - 1] = 0
    rest = (gaps[:, None] >> np.arange(width - 1, -1, -1)) & 1
    head = np.array([len(values), width, len(unary)], np.int64).tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    if not code:
        return np.zeros(0, np.uint64)
    n, width, length = np.frombuffer(code, np.int64, 3).tolist()
    data = np.frombuffer(code, np.uint8, offset=24)
    cut_at = (length + 7) // 8
    quotients = np.diff(np.flatnonzero(np.unpackbits(data[:cut_at], count=length) == 0), prepend=-1) - 1
    bits = np.unpackbits(data[cut_at:], count=n * width).reshape(n, width).astype(np.int64)
    return np.cumsum((quotients << width) + bits @ (1 << np.arange(width - 1, -1, -1))).astype(np.uint64)


def _number(owner_bits: int):
    """Give each row its sender, the owner of its fingerprint and the fingerprint's place in what the sender sends there."""

    def number(rows: pa.Table, part: int) -> pa.RecordBatch:
        prints = rows.column("print").to_numpy()
        kinds, at, counts = np.unique(prints, return_inverse=True, return_counts=True)
        owners = kinds >> (BITS - owner_bits)
        place = np.arange(len(kinds)) - np.searchsorted(owners, owners)
        task = TaskContext.get().partitionId()
        sender = np.full(len(prints), (task << 20) + part)
        row = (np.int64(task) << 40) + part * SENDER_ROWS + np.arange(len(prints))
        for name, column in (("row", row), ("sender", sender), ("owner", owners[at]), ("place", place[at]), ("twice", counts[at] > 1)):
            rows = rows.append_column(name, pa.array(column))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, part = [], 0, 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= SENDER_ROWS - 100_000:
                yield from number(pa.Table.from_batches(held), part).to_batches()
                held, n, part = [], 0, part + 1
        if n:
            yield from number(pa.Table.from_batches(held), part).to_batches()

    return run


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        senders, values = batch.column("sender").to_numpy(), batch.column("print").to_numpy()
        for sender in np.unique(senders).tolist():
            prints.setdefault(sender, []).append(np.stack([values, batch.column("owner").to_numpy()])[:, senders == sender])
    for sender, parts in prints.items():
        (values, owners) = np.unique(np.concatenate(parts, axis=1), axis=1)
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        codes = [golomb_encode(x.astype(np.uint64)) for x in np.split(values, starts[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners[starts]), pa.array(np.full(len(starts), sender)), pa.array(codes, pa.binary())], ["owner", "sender", "code"]
        )


def _answer(parts: pa.Table) -> pa.Table:
    """For each sender of an owner's stretch, a bitmap of the fingerprints that other senders hold too."""
    lists = [golomb_decode(x) for x in parts.column("code").to_pylist()]
    kinds, at, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(counts[at] > 1, np.cumsum([len(x) for x in lists])[:-1])
    bitmaps = pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())
    return pa.table({"owner": parts.column("owner"), "sender": parts.column("sender"), "bitmap": bitmaps})


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which row of each set of equal texts stays: ``(id, keep_id, group_size, kept, text_sha256)``.

    One row per input row.  Texts are equal if all their bytes are; a null text counts as
    empty.  The row with the largest id stays; of repeated rows with that id one stays, and
    a null id is less than any other.  Other columns are not looked at.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    docs = docs.select(F.col(id).alias("id"), data.alias("text"))
    print_ = F.shiftrightunsigned(F.xxhash64("text"), 64 - BITS)
    kind = docs.schema["id"].dataType.simpleString()
    plain = docs.select("id", print_.alias("print"), F.unhex(F.sha2("text", 256)).alias("sha"))
    owner_bits = max(0, (docs.count() // OWNER_ROWS).bit_length())
    schema = f"id {kind}, print long, sha binary, row long, sender long, owner long, place long, twice boolean"
    rows = cut(plain.mapInArrow(_number(owner_bits), schema))

    sent = rows.select("sender", "owner", "print").mapInArrow(_send, "owner long, sender long, code binary")
    bitmaps = sent.groupBy("owner").applyInArrow(_answer, "owner long, sender long, bitmap binary")
    byte = "cast(conv(hex(substring(bitmap, cast(place div 8 as int) + 1, 1)), 16, 10) as int)"
    shared = F.expr(f"getbit({byte}, cast(7 - place % 8 as int)) = 1")
    suspects = cut(rows.join(bitmaps, ["owner", "sender"]).where(F.col("twice") | shared).select("id", "row", "print", "sha"))

    prints = cut(suspects.select("print").distinct())
    few = prints.count() <= BROADCAST_ROWS
    moved = docs.withColumn("print", print_).join(F.broadcast(prints) if few else prints, "print", "left_semi")
    equal = moved.groupBy("print", "text").agg(F.count("*").alias("n")).where("n > 1")
    equal = equal.select("print", F.unhex(F.sha2("text", 256)).alias("sha"), "n")
    last = suspects.groupBy("print", "sha").agg(F.max(F.struct("id", "row")).alias("last"))
    groups = cut(last.join(equal, ["print", "sha"]).select("print", "sha", "last", "n"))
    found = rows.select("id", "row", "print", "sha").join(groups, ["print", "sha"], "left")
    return found.select(
        F.col("id").alias(id),
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every row of ``documents``, which of its exact copies stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
