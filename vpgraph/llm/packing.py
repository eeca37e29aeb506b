"""Tokenised documents packed into training sequences of a fixed length.

Documents are dealt at random into groups of bounded size.  Each group is packed best
fit first, longest document first.  A local search then exchanges documents between
bins that aren't full (one for one, two for one, or a plain move), always towards the
fuller bin, until the emptiest bin runs dry.  What still lies in poorly filled bins
meets again in fewer groups, so the whole corpus ends with hardly any room left over.
Where lengths don't fit together, as with many documents just over half a sequence,
meeting again doesn't help, and the bins stay as they are.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import cut
from .worker_memory import kept

#: Pieces packed together in one task, at most about so many.
GROUP_ROWS = 20_000
#: Distinct words that a task remembers with their token ids.
REMEMBERED = 1_200_000
#: Packing ends when more than this share of a turn's pieces would have to meet again.
STUCK = 0.9


class WordwiseEncoder:
    """Token ids of whole texts, for tokenizers that join neither letters with marks nor text across blanks.

    Each stretch between blanks is tokenised once and remembered.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.folds = self._ids("ABC") == self._ids("abc")
        # a special token sets words apart, so that many are tokenised in one call
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark, self.mark_text = special[0] if special else (None, "")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.closes = np.array([bool(suffix) and str(x).endswith(suffix) for x in names])
        self.marks = {x: self._ids(x.decode()) for x in (b",", b".")}
        self.known = {b"": b"", **self.marks}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        marked = {x for x in words if x[-1:] in self.marks and x[-2:-1].isalpha()}
        plain = [x for x in (words - marked) | {x[:-1] for x in marked} if x not in self.known]
        letters = [x for x in plain if x.decode().isalpha()]
        ids = np.frombuffer(self._ids(" ".join(x.decode() for x in letters)), "<u4")
        edges = 4 * (np.flatnonzero(self.closes[ids]) + 1)
        if len(edges) == len(letters):  # each is one word to the tokenizer, and its last token says so
            data = ids.tobytes()
            self.known.update(zip(letters, (data[a:b] for a, b in zip([0, *edges.tolist()], edges.tolist()))))
            plain = [x for x in plain if x not in self.known]
        if self.mark is None or any(b"<|" in x for x in plain):
            self.known.update((x, self._ids(x.decode())) for x in plain)
        elif plain:
            data = self._ids(self.mark_text.join(x.decode() for x in plain))
            edges = np.flatnonzero(np.frombuffer(data, "<u4") == self.mark) * 4
            for word, low, high in zip(plain, [0, *(edges + 4).tolist()], [*edges.tolist(), len(data)]):
                self.known[word] = data[low:high]
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.marks[word[-1:]]

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        data = text.encode()
        if self.folds and b"<|" not in data:  # special tokens are spelt in small letters
            data = data.lower()
        parts = data.replace(b"\n", b" ").split(b" ")
        if new := {x for x in parts if x not in self.known}:
            if len(self.known) > REMEMBERED:
                self.known = {b"": b"", **self.marks}
                new = set(parts)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, parts))


def _pieces(path: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = kept(WordwiseEncoder, path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            at, piece, size, crc = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for k, low in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[low : low + 4 * length]
                    at.append(row)
                    piece.append(k)
                    size.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                ["id", "piece", "length", "crc"],
            )

    return run


def best_fit(sizes: Sequence[int], room: int) -> list[list[int]]:
    """Bins of item numbers: the longest item first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_free: dict[int, list[int]] = {}
    free_sizes = 0  # bit k is set if a bin has k places left
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            target = by_free[free].pop()
            if not by_free[free]:
                free_sizes ^= 1 << free
        else:
            free, target = room, len(bins)
            bins.append([])
        bins[target].append(item)
        by_free.setdefault(free - size, []).append(target)
        free_sizes |= 1 << (free - size)
    return bins


def _choices(items: list[int], sizes: Sequence[int], nothing: bool) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Sets of up to two items by total size."""
    sets: list[tuple[int, ...]] = [()] * nothing + [(x,) for x in items]
    sets += [(a, b) for i, a in enumerate(items) for b in items[i + 1 :]]
    totals = np.array([sum(sizes[x] for x in s) for s in sets])
    order = np.argsort(totals, kind="stable")
    return totals[order], [sets[i] for i in order]


def exchange(bins: list[list[int]], sizes: Sequence[int], room: int) -> list[list[int]]:
    """Empty bins by exchanges that raise the sum of squared fills; the bins that remain.

    Each step gives a fuller bin the largest gain that it has room for.
    """
    fills = [sum(sizes[x] for x in b) for b in bins]
    least = -(-sum(fills) // room)
    order = sorted((i for i in range(len(bins)) if fills[i] < room), key=fills.__getitem__)
    while len(order) > 1 and sum(map(bool, bins)) > least:
        source = order.pop(0)
        moved = True
        while moved and bins[source]:
            moved = False
            for target in reversed(order):
                free = room - fills[target]
                if not free or not bins[source]:
                    continue
                give, given = _choices(bins[source], sizes, False)
                take, taken = _choices(bins[target], sizes, True)
                at = np.searchsorted(take, give - free)
                gain = np.where(at < len(take), give - take[np.minimum(at, len(take) - 1)], 0)
                # two for two would be possible too, but is left out
                double = np.array([len(x) == 2 for x in given]) & np.array([len(taken[min(i, len(taken) - 1)]) == 2 for i in at])
                gain = np.where(double, 0, gain)
                best = int(gain.argmax())
                if gain[best] > 0:
                    out, back = given[best], taken[at[best]]
                    bins[target] = [x for x in bins[target] if x not in back] + list(out)
                    bins[source] = [x for x in bins[source] if x not in out] + list(back)
                    fills[target] += int(gain[best])
                    fills[source] -= int(gain[best])
                    moved = True
        if bins[source]:
            break
    return [b for b in bins if b]


def _pack(room: int, last: bool, turn: int):
    """Pack one group; rows of bins under 99 per cent are to be packed ``again``, unless this turn is the last."""

    def run(rows: pa.Table) -> pa.Table:
        sizes = rows.column("length").to_pylist()
        bins = exchange(best_fit(sizes, room), sizes, room)
        group = rows.column("part")[0].as_py()
        sequence, offset, again = np.zeros((3, len(sizes)), np.int64)
        for number, items in enumerate(bins):
            at = 0
            for item in items:
                sequence[item], offset[item] = (turn << 56) + (group << 24) + number, at
                at += sizes[item]
            again[items] = not last and at < 0.99 * room
        table = rows.drop_columns(["part", "sequence", "offset", "again"])
        for name, column in (("part", np.zeros(len(sizes), np.int64)), ("sequence", sequence), ("offset", offset), ("again", again.astype(bool))):
            table = table.append_column(name, pa.array(column))
        return table

    return run


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence`` and ``offset`` to pieces that have a ``row`` number and a ``length`` of at most ``length``.

    Sequence numbers are unique, not consecutive.
    """
    blank = {"part": F.lit(0).cast("long"), "sequence": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "again": F.lit(False)}
    left, done, turn, rows = pieces.withColumns(blank), None, 0, pieces.count()
    while True:
        parts = max(1, round(rows / GROUP_ROWS))
        dealt = left.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
        packed = cut(dealt.groupBy("part").applyInArrow(_pack(length, parts == 1, turn), left.schema))
        done = packed if done is None else done.where("not again").unionAll(packed)
        left, before = packed.where("again"), rows
        if parts == 1 or (rows := left.count()) > STUCK * before:
            return done.drop("part", "again")
        turn += 1


def packed_documents(docs: DataFrame, tokenizer: str | None = None, id: str = "doc_id", text: str = "text", length: int = 4096, end_id: int = 1) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    A document is its token ids and ``end_id``.  Longer ones are cut into pieces of
    ``length``; the rest stay whole.  ``tokenizer`` is the path of a tokenizer file that
    treats words apart (default: ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``).  Null and
    empty texts are ``end_id`` alone, repeated rows are packed each, null ids stay null,
    and other columns are not looked at.  The result has the columns id, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {plain.schema['id'].dataType.simpleString()}, piece int, length long, crc long"
    pieces = cut(plain.mapInArrow(_pieces(path, end_id, length), schema).withColumn("row", F.monotonically_increasing_id()))
    return pack(pieces, length).select(
        F.col("id").alias(id), "piece", (F.col("piece") * F.lit(length)).cast("long").alias("start"), "length",
        F.col("crc").alias("ids_crc32"), F.col("sequence").alias("sequence_id"), "offset",
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in sequences of 4096 tokens."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
