"""Quality rules on single documents and on lines that many documents of a host share.

Lines count as equal after lower-casing A-Z and evening out white space.  A line found in
too many different documents of a host is furniture (menus, notices, templates) and is
removed; a document that mostly consists of such lines is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut, work_dir
from . import text_hash
from .bounded import small_side

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Common lines (16 bytes each) that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _repeated(words: np.ndarray) -> int:
    """Words that lie in a run of three words found twice or more."""
    runs = text_hash.run_hashes(words, 3)
    _, at, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.concatenate((counts[at] > 1, [False, False])) if len(runs) else np.zeros(0, bool)
    return int((again | np.roll(again, 1) | np.roll(again, 2)).sum())


def _line_edges(words: text_hash.Words, text: int) -> np.ndarray:
    """Numbers of the words that begin a line of a text, with one more entry at the end; lines without words don't count."""
    a, b = words.bounds[text : text + 2]
    low, high = words.offsets[text : text + 2]
    breaks = np.flatnonzero(words.data[low:high] == 10) + low
    return np.unique(np.concatenate(([a], np.searchsorted(words.starts[a:b], breaks) + a, [b])))


def _measure(texts: list[bytes]) -> Iterator[tuple]:
    """Per text: words, their characters, symbols, repeated lines, words in repeated runs, a name of its lines; its distinct lines with their words."""
    plain, folded = text_hash.words_of(texts, fold=False), text_hash.words_of(texts)
    sums, down = text_hash.running_sums(folded.hashes)
    inside = np.zeros(len(plain.data) + 1, np.int8)
    inside[plain.starts] += 1
    inside[plain.ends] -= 1
    letters = np.concatenate(([0], np.cumsum((np.cumsum(inside[:-1]) > 0) & (plain.data & 0xC0 != 0x80))))[plain.offsets]
    symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[plain.data])))[plain.offsets]
    for i, text in enumerate(texts):
        a, b = plain.bounds[i : i + 2]
        lines = [x for x in text.split(b"\n") if x.strip()]
        edges = _line_edges(plain, i)
        hashes = text_hash.mix((sums[edges[1:]] - sums[edges[:-1]]) * down[edges[:-1]])
        kinds, at = np.unique(hashes, return_inverse=True)
        sizes = np.bincount(at, np.diff(edges), len(kinds)).astype(np.int64)
        name = int((kinds * sizes.astype(np.uint64)).sum(dtype=np.uint64).astype(np.int64))
        yield (
            int(b - a), int(letters[i + 1] - letters[i]), int(symbols[i + 1] - symbols[i]), len(lines) - len(set(lines)),
            _repeated(plain.hashes[a:b]), name, kinds.view(np.int64), sizes,
        )


_COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
    "name": pa.int64(), "lines": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()),
}


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_hash.portions(batches):
        texts = [x or b"" for x in batch.column("text").to_pylist()]
        rows = [row for low, high in text_hash.blocks(texts) for row in _measure(texts[low:high])]
        columns = [pa.array(list(x), t) for x, t in zip(zip(*rows), _COLUMNS.values())] if rows else [pa.array([], t) for t in _COLUMNS.values()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), batch.column("host"), *columns], ["row", "id", "host", *_COLUMNS])


def _without(text: bytes, common: np.ndarray) -> str:
    """A text without the lines whose hashes are in ``common``."""
    words = text_hash.words_of([text])
    sums, down = text_hash.running_sums(words.hashes)
    edges = _line_edges(words, 0)
    hashes = text_hash.mix((sums[edges[1:]] - sums[edges[:-1]]) * down[edges[:-1]]).view(np.int64)
    gone = iter(np.isin(hashes, common).tolist())
    return b"\n".join(x for x in text.split(b"\n") if not (x.strip() and next(gone))).decode()


@F.pandas_udf(T.StringType())
def _remaining(texts: pd.Series, common: pd.Series) -> pd.Series:
    return pd.Series([t if t is None or c is None else _without(t.encode(), np.asarray(c)) for t, c in zip(texts, common)], dtype=object)


def quality(
    docs: DataFrame, id: str = "doc_id", text: str = "text", host: str = "source", least_docs: int = 10, share: float = 0.02, least_left: float = 0.3,
    cleaned: str | None = None,
) -> DataFrame:
    """Counts and verdicts for every document.

    The columns are id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``words_left``.  A document fails the base
    rules with fewer than 50 words or with more than half of its words in repeated runs of
    three.  A line is common if more than ``least_docs`` documents of its host have it, and
    more than ``share`` of them; documents of the same lines count once.  A document stays if
    it passes the base rules and ``least_left`` of its words lie outside common lines.  A null
    text counts as empty, a null host is a host of its own, repeated rows are judged each,
    and other columns are not looked at.  ``cleaned`` names a column to add with the text
    without its common lines, which has ``words_left`` words.
    """
    number = F.monotonically_increasing_id()
    if cleaned:
        path = work_dir(docs.sparkSession, "numbered")  # numbers given anew at each reading could differ
        docs.select(id, text, host).withColumn("_number", number).write.parquet(path, compression="zstd")
        docs, number = docs.sparkSession.read.parquet(path), F.col("_number")
    plain = docs.select(number.alias("row"), F.col(id).alias("id"), F.col(host).cast("string").alias("host"), F.col(text).cast("binary").alias("text"))
    schema = f"row long, id {plain.schema['id'].dataType.simpleString()}, host string, " + ", ".join(
        f"{c} {'array<long>' if pa.types.is_list(t) else 'long'}" for c, t in _COLUMNS.items()
    )
    known = cut(plain.mapInArrow(_measures, schema).withColumn("host", F.xxhash64("host")))
    once = known.where("n_words > 0").groupBy("host", "name", "n_words").agg(F.first("lines").alias("lines"))
    once = cut(once.select("host", "lines"))
    limits = once.groupBy("host").agg(F.greatest(F.lit(float(least_docs)), F.count("*") * F.lit(share)).alias("most"))
    counts = once.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > least_docs)
    common = small_side(cut(counts.join(limits, "host").where("docs > most").select("host", "line")), BROADCAST_ROWS)
    lines = known.select("row", "host", F.explode(F.arrays_zip("lines", "sizes")).alias("x")).select("row", "host", F.col("x.lines").alias("line"), F.col("x.sizes").alias("size"))
    found = lines.join(common, ["host", "line"])
    gone = found.groupBy("row").agg(F.sum("size").alias("gone"), *[F.collect_list("line").alias("common")] * bool(cleaned))
    judged = known.drop("lines", "sizes").join(gone, "row", "left").withColumn("words_left", F.col("n_words") - F.coalesce("gone", F.lit(0)))
    if cleaned:
        judged = judged.join(docs.select(number.alias("row"), F.col(text).alias("text")), "row")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    left = [_remaining("text", "common").alias(cleaned)] if cleaned else []
    return judged.select(
        F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("words_left") >= F.col("n_words") * F.lit(least_left))).alias("kept"), "words_left", *left,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every row of ``documents``; a source is a host."""
    return quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
