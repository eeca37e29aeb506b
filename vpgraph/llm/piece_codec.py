"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

For models of the pair-merging kind whose pieces hold blanks only at their front.  Two
facts make such an encoding a path problem: a series of pieces is the encoding of its text
exactly if every two neighbours are the encoding of theirs, and a blank after another
character always begins a new piece.

A giant document is cut into chunks at any character.  For each chunk, a matrix says which
pieces across its front edge can go with which across its end: weight 0 if they can, minus
infinity if not, so that products in the max-plus sense join neighbouring chunks.  The one
path through all matrices fixes the pieces at the edges, and each chunk is then encoded on
its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import cut
from . import text_hash
from .worker_memory import kept

CHUNK = 50_000
REMEMBERED = 600_000
_WORDS = re.compile(r"\n| *[^ \n]+| +")
#: A piece that ends ``over`` characters beyond an edge.
Edge = tuple[int, str]


class PieceCodec:
    """Encodes stretches of text by their words, each of which is looked up once."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = {x.replace("▁", " ") for i, x in enumerate(names) if not self.model.is_byte(i) and not self.model.is_control(i)}
        self.longest = max(map(len, self.pieces))
        self.line = self.model.encode("\n")[-1]
        self.bytes = [bytes([int(x[1:-1], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words without the blank that the model puts before a text: a line end before each keeps it off."""
        ids = np.array(self.model.encode("\n" + "\n".join(words)), "<i4")
        at = np.flatnonzero(ids == self.line)
        for word, a, b in zip(words, at + 1, [*at[1:], len(ids)]):
            self.known[word] = ids[a:b].tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a stretch that begins and ends at the edges of pieces, as little-endian integers."""
        words = _WORDS.findall(text)
        if new := [x for x in dict.fromkeys(words) if x not in self.known]:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = list(dict.fromkeys(words))
            if "\n" in new:
                new.remove("\n")
                self.known["\n"] = np.array([self.line], "<i4").tobytes()
            if new:
                self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _goes(self, a: str, b: str) -> bool:
        return not a or self.encode(a + b) == self.encode(a) + self.encode(b) if "\n" not in a + b else True

    def _ending(self, text: str, end: int, first: int) -> Iterator[tuple[int, str]]:
        """Pieces of ``text`` that end at ``end`` and begin at ``first`` or later, each with its beginning."""
        for start in range(end - 1, max(first, end - self.longest) - 1, -1):
            if end - start == 1 or text[start:end] in self.pieces:
                yield start, text[start:end]

    def edges(self, before: str, after: str) -> list[Edge]:
        """All pieces that end at the edge between two texts or reach across it."""
        text, at = before + after, len(before)
        return [(end - at, piece) for end in range(at, min(len(text), at + self.longest - 1) + 1) for start, piece in self._ending(text, end, 0) if start < at]

    def paths(self, text: str, begin: Edge, limit: int) -> list[dict[str, tuple[int, str]]]:
        """For each place, the pieces that can end there after ``begin``, each with the end and piece before it.

        Pieces begin before ``limit``.
        """
        came: list[dict[str, tuple[int, str]]] = [{} for _ in range(len(text) + 1)]
        came[begin[0]][begin[1]] = (-1, "")
        for end in range(begin[0] + 1, len(text) + 1):
            for start, piece in self._ending(text, end, begin[0]):
                if start < limit:
                    for last in came[start]:
                        if self._goes(last, piece):
                            came[end][piece] = (start, last)
                            break
        return came

    def matrix(self, before: str, body: str, after: str) -> list[tuple[Edge, Edge]]:
        """The pairs of front and end edges that a chunk allows (weight 0); all others are minus infinity."""
        begins = self.edges(before, body + after) if before else [(0, "")]
        ends = self.edges(before + body, after) if after else None
        size = len(body)
        cuts = [m.start() + 1 for m in re.finditer(r"[^ ] ", body)]
        cuts = [x for x in cuts if x >= self.longest or not before]
        text = body + after[: self.longest - 1]

        def reached(came: list[dict]) -> list[Edge]:
            if ends is None:
                return [(0, "")] if came[size] else []
            return [(over, piece) for over, piece in ends if size + over < len(came) and piece in came[size + over]]

        if not cuts:
            return [(b, e) for b in begins for e in reached(self.paths(text, b, size))]
        head, tail = cuts[0], cuts[-1]
        tails = [(o, p) for o, p in (reached([{}] * tail + self.paths(text[tail:], (0, ""), size - tail)))]
        return [(b, e) for b in begins if self.paths(text[:head], b, head)[head] for e in tails]

    def between(self, body: str, after: str, begin: Edge, end: Edge) -> bytes:
        """The ids of the pieces that begin in a chunk, given those across its edges."""
        size = len(body)
        cuts = [x for m in re.finditer(r"[^ ] ", body) if (x := m.start() + 1) >= begin[0]]
        text = body + after[: end[0]]
        head, tail = (cuts[0], cuts[-1]) if cuts else (size + end[0], size + end[0])
        front = self._trace(text[:head], begin, "" if cuts else end[1], min(head, size))
        back = self._trace(text[tail:], (0, ""), end[1], size - tail) if cuts else b""
        return front + self.encode(text[head:tail]) + back

    def _trace(self, text: str, begin: Edge, last: str, limit: int) -> bytes:
        came, at, parts = self.paths(text, begin, limit), len(text), []
        piece = last or next(iter(came[at]))
        while (at, piece) != begin:
            parts.append(self.encode(piece))
            at, piece = came[at][piece]
        return b"".join(reversed(parts))


def _arrays(codes: list[bytes]) -> pa.Array:
    return pa.array([np.frombuffer(x, "<i4") for x in codes], pa.list_(pa.int32()))


def _encode_whole(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(PieceCodec, path)
        for batch in text_hash.portions(batches):
            codes = [codec.encode(" " + t if (t := x.as_py()) else "") for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.zeros(len(codes), np.int32)), _arrays(codes)], ["id", "part", "ids"])

    return run


def _matrices(path: str):
    edge = pa.struct([("over", pa.int32()), ("piece", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(PieceCodec, path)
        for batch in batches:
            rows = [codec.matrix(*(batch.column(c)[i].as_py() for c in ("before", "body", "after"))) for i in range(batch.num_rows)]
            pairs = [[{"a": {"over": a[0], "piece": a[1]}, "b": {"over": b[0], "piece": b[1]}} for a, b in row] for row in rows]
            kind = pa.list_(pa.struct([("a", edge), ("b", edge)]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("part"), pa.array(pairs, kind)], ["row", "part", "pairs"])

    return run


def product(a: set[tuple[Edge, Edge]], b: set[tuple[Edge, Edge]]) -> set[tuple[Edge, Edge]]:
    """The matrix of two neighbouring stretches together; products may be taken in any grouping."""
    ends: dict[Edge, list[Edge]] = {}
    for middle, end in b:
        ends.setdefault(middle, []).append(end)
    return {(begin, end) for begin, middle in a for end in ends.get(middle, ())}


def edge_path(matrices: list[set[tuple[Edge, Edge]]], begin: Edge, end: Edge) -> list[tuple[Edge, Edge]]:
    """The pair of edges of every chunk on the one path from ``begin`` to ``end``.

    Neighbours are multiplied in pairs until one matrix is left; on the way back, each product's
    own edges fix the edge between its two halves.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([product(*below[i : i + 2]) if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    found = [(begin, end)]
    for below in reversed(levels[:-1]):
        halves = []
        for i, (first, last) in enumerate(found):
            if 2 * i + 1 == len(below):
                halves.append((first, last))
                continue
            ahead = {middle for x, middle in below[2 * i] if x == first}
            middle = next(x for x, y in below[2 * i + 1] if y == last and x in ahead)
            halves += [(first, middle), (middle, last)]
        found = halves
    return found


def _join_edges(rows: pa.Table) -> pa.Table:
    """The edges of every chunk of a document."""
    rows = rows.sort_by("part")
    edge = lambda x: (x["over"], x["piece"])
    matrices = [{(edge(p["a"]), edge(p["b"])) for p in pairs} for pairs in rows.column("pairs").to_pylist()]
    found = edge_path(matrices, (0, ""), (0, ""))
    columns = {"row": rows.column("row"), "part": rows.column("part")}
    for i, side in enumerate("ab"):
        columns |= {f"{side}_over": pa.array([x[i][0] for x in found], pa.int32()), f"{side}_piece": pa.array([x[i][1] for x in found], pa.string())}
    return pa.table(columns)


def _encode_chunks(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(PieceCodec, path)
        for batch in batches:
            rows = batch.select(["body", "after", "a_over", "a_piece", "b_over", "b_piece"]).to_pylist()
            codes = [codec.between(r["body"], r["after"], (r["a_over"], r["a_piece"]), (r["b_over"], r["b_piece"])) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), _arrays(codes)], ["id", "part", "ids"])

    return run


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: str | None = None, id: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """The piece ids of every document: ``(id, part, ids)``.

    Texts of more than ``chunk`` characters come in several parts, numbered from 0; the parts
    together are exactly what the model gives for the whole text.  Null and empty texts have
    one part without ids.  ``chunk`` must be longer than any piece.  Repeated rows are encoded each, and other columns are not looked at.
    ``model`` is a model file (default: ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``).
    """
    path = _model(model)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    whole = rows.where(~long).mapInArrow(_encode_whole(path), f"id {kind}, part int, ids array<int>")

    giants = rows.where(long).select("id", F.monotonically_increasing_id().alias("row"), F.concat(F.lit(" "), "text").alias("text"))
    last = F.floor((F.length("text") - 1) / chunk).cast("int")
    parts = giants.withColumn("part", F.explode(F.sequence(F.lit(0), last))).withColumn("at", F.col("part") * chunk + 1)
    near = PieceCodec(path).longest
    chunks = cut(parts.select(
        "id", "row", "part", F.expr(f"case when part = 0 then '' else substring(text, greatest(at - {near}, 1), least({near}, at - 1)) end").alias("before"),
        F.expr(f"substring(text, at, {chunk})").alias("body"), F.expr(f"substring(text, at + {chunk}, {near})").alias("after"),
    ).repartition("row", "part"))
    edge = "struct<over: int, piece: string>"
    matrices = chunks.mapInArrow(_matrices(path), f"row long, part int, pairs array<struct<a: {edge}, b: {edge}>>")
    edges = matrices.groupBy("row").applyInArrow(_join_edges, "row long, part int, a_over int, a_piece string, b_over int, b_piece string")
    split = chunks.join(edges, ["row", "part"]).mapInArrow(_encode_chunks(path), f"id {kind}, part int, ids array<int>")
    return whole.unionAll(split).withColumnRenamed("id", id)


def decode(encoded: DataFrame, model: str | None = None, id: str = "doc_id") -> DataFrame:
    """The text of every part of encoded documents, beside its ids: ``(id, part, ids, text)``.

    The parts of a document in order are its text; the sign U+2581, by which the model writes
    a blank, comes back as a blank.
    """
    path = _model(model)
    kind = encoded.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(PieceCodec, path)
        for batch in (whole.slice(low, 500) for whole in batches for low in range(0, whole.num_rows, 500)):
            texts = [codec.decode(x.values.to_numpy()) for x in batch.column("ids")]
            texts = [t[1:] if part == 0 else t for t, part in zip(texts, batch.column("part").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "part", "ids", "text"])

    return encoded.select(F.col(id).alias("id"), "part", "ids").mapInArrow(run, f"id {kind}, part int, ids array<int>, text string").withColumnRenamed("id", id)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of all ``documents``, with the length and checksum of the text that they decode to."""
    found = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return found.select("doc_id", "part", "ids", F.length("text").alias("decoded_chars"), F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))
