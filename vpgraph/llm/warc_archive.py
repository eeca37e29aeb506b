"""Web archives (WARC) compressed with Zstandard and a dictionary of their own.

An archive is a leading skippable frame with the dictionary, then one frame per record.
Spark's text writer puts the frames into files: an empty skippable frame serves as its
line end, so that any reader of the format passes over it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut, work_dir
from .text_hash import portions

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
#: Records from which an archive's dictionary is made, and its size in bytes, at most.
SAMPLE_RECORDS, DICTIONARY_BYTES = 200, 32_768
#: Revisit records (about 100 bytes each) that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 200_000
#: Compressed bytes after which a task starts another archive; readers hold one archive at a time.
ARCHIVE_BYTES = 64 << 20
_STEP = 1 << 16
_FRAME = pa.schema([("archive", pa.int32()), ("place", pa.int64()), ("frame", pa.binary())])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, id: str | None, url: str | None, refers: str | None, payload: bytes) -> bytes:
    """One record; a revisit keeps the HTTP head, which tells the length, and drops the body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload * (kind == "response")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:record:{'' if id is None else id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:record:{refers}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> tuple[list[bytes], zstandard.ZstdCompressor]:
    """The frames that begin an archive, and what compresses its records."""
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:  # too few records to learn from
        return [], zstandard.ZstdCompressor()
    data = words.as_bytes()
    return [DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data], zstandard.ZstdCompressor(dict_data=words)


def _frames(archive_bytes: int):
    """Frames with the number of their archive within the task, and their place there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = place = size = 0
        packer = None
        for batch in portions(batches, "payload"):
            rows = zip(*(batch.column(c) for c in ("kind", "id", "url", "refers", "payload")))
            records = (_record(*(x.as_py() for x in row)) for row in rows)
            found = []
            while sample := [r for _, r in zip(range(SAMPLE_RECORDS), records)]:
                frames = []
                if packer is None:
                    frames, packer = _dictionary(sample)
                for frame in chain(frames, map(packer.compress, sample)):
                    found.append((archive, place, frame))
                    place += 1
                    size += len(frame) + len(EMPTY_FRAME)
                if size >= archive_bytes:
                    archive, place, size, packer = archive + 1, 0, 0, None
            yield pa.RecordBatch.from_pylist([dict(zip(_FRAME.names, x)) for x in found], _FRAME)

    return run


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row below ``path``.

    Every task writes archives of its own, and starts another once one holds ``archive_bytes``
    (exceeded by at most 200 records).  An empty table gives a folder without archives.

    Of rows with equal payloads of ``least_bytes`` or more, that with the largest id is a
    response and the others are revisits of it.  A null payload counts as empty; a null url
    is left out.  Repeated rows of a response's id are responses as well.  A row with a null id
    revisits a row with an id; where none has an equal payload, it is a response.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    known = cut(rows.where(F.length("payload") >= least_bytes).select("id", F.sha1("payload").alias("sha"), F.length("payload").alias("size")))
    last = known.groupBy("sha", "size").agg(F.max("id").alias("refers"), F.count("*").alias("n")).where("n > 1")
    again = cut(known.join(cut(last), ["sha", "size"]).where("not id <=> refers").select(F.col("id").alias("of"), "sha", "refers").distinct())
    again = F.broadcast(again) if again.count() <= BROADCAST_ROWS else again
    found = rows.join(again, rows["id"].eqNullSafe(again["of"]) & (F.sha1(rows["payload"]) == again["sha"]), "left")
    kind = F.when(F.col("refers").isNull(), "response").otherwise("revisit")
    sealed = found.select(kind.alias("kind"), F.col("id").cast("string"), "url", F.col("refers").cast("string"), "payload")
    # the dictionary has to come first in its file
    frames = sealed.mapInArrow(_frames(archive_bytes), "archive int, place long, frame binary").sortWithinPartitions("archive", "place")
    frames.select("archive", F.col("frame").cast("string")).write.partitionBy("archive").option("lineSep", EMPTY_FRAME).text(path)


def frames_of(data: memoryview) -> Iterator[bytes]:
    """The contents of an archive's frames, by the dictionary in its leading skippable frame, if it has one.

    Raises ``ValueError`` or ``ZstdError`` where the archive is damaged.
    """
    at, unpacker = 0, None
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at + 8 + size > len(data):
                raise ValueError("the archive ends within a frame")
            if at == 0 and magic == DICTIONARY_FRAME:
                words = bytes(data[8 : 8 + size])
                if words[:4] == zstandard.FRAME_HEADER:
                    words = zstandard.ZstdDecompressor().decompress(words)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            at += 8 + size
            continue
        unpacker = unpacker or zstandard.ZstdDecompressor()
        one, parts = unpacker.decompressobj(), []
        while not one.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a frame")
            parts.append(one.decompress(data[at : at + _STEP]))
            at = min(at + _STEP, len(data)) - len(one.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of a record; ``problem`` says what is wrong with it, if anything."""
    head, found, block = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    problem = None
    if not found or not lines[0].startswith("WARC/1."):
        problem = "no WARC head"
    elif missing := [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in fields]:
        problem = "missing " + ", ".join(missing)
    elif not record.endswith(b"\r\n\r\n") or fields["content-length"] != str(len(block) - 4):
        problem = "the block's length differs from Content-Length"
    elif kind == "response" and (told is None or int(told[1]) != len(payload) or digest != _digest(payload)):
        problem = "the payload differs from its length or digest"
    name = lambda x: (m := re.fullmatch(r"<urn:record:(.+)>", fields.get(x, ""))) and m[1]
    return {
        "record_type": kind, "record_id": name("warc-record-id"), "refers_to": name("warc-refers-to"), "url": fields.get("warc-target-uri"),
        "payload_bytes": int(told[1]) if told else None, "payload_digest": digest, "payload": payload if kind == "response" else None, "problem": problem,
    }


def _records(content: memoryview) -> Iterator[dict]:
    """The records of an archive; where it is damaged, a last one tells of it."""
    try:
        yield from map(parse_record, frames_of(content))
    except (ValueError, zstandard.ZstdError) as damage:
        yield {"problem": f"damaged archive: {damage}"}


def _read(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in _records(memoryview(content.as_buffer())):
                    rows.append({k: v for k, v in record.items() if k in columns})
                    size += len(rows[-1].get("payload") or b"")
                    if len(rows) == 1000 or size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in columns])
    return run


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``.

    ``problem`` says what is wrong with a record, and is null otherwise.  An archive that is cut
    off or spoilt gives its records up to there and one more row, which has only a ``problem``.
    An archive is held in memory whole.
    """
    columns = ["record_type", "record_id", "refers_to", "url", "payload_bytes", "payload_digest", *["payload"] * payload, "problem"]
    types = {"payload_bytes": "long", "payload": "binary"}
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read(columns), ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` to archives and read their records back."""
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archives(spark, path, payload=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"), "problem"
    )
