"""Passages that repeat across documents, found by runs of words.

From every sentence starts a run: the fewest sentences, two at least, that hold twelve
words or more.  Where 50 consecutive words hold no such run, as in a long sentence, one of
their stretches of 44 words is a run: that with the smallest hash, so that equal words give
equal runs wherever they stand.  Any 50 words that two documents share thus hold a run of
both.  Runs are hashed and joined over the whole corpus.  Where a run occurs more than once,
all occurrences but the first lose their words.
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

SENTENCES, WORDS = 2, 12
#: Shared words that always hold a run, and the length of runs that don't keep to sentences.
PASSAGE, STRETCH = 50, 44
_ENDS = np.isin(np.arange(256), list(b".!?"))


def _sentence_starts(words: text_hash.Words, text: int) -> np.ndarray:
    """Numbers of the words that begin a sentence: the first, and those after a full stop, mark or new line."""
    a, b = words.bounds[text : text + 2]
    if a == b:
        return np.zeros(0, np.int64)
    lines = words.data == 10
    breaks = np.concatenate(([0], np.cumsum(lines[words.offsets[text] : words.offsets[text + 1]])))
    ends, starts = words.ends[a : b - 1], words.starts[a + 1 : b]
    low = words.offsets[text]
    new = _ENDS[words.data[ends - 1]] | (breaks[starts - low] > breaks[ends - low])
    return a + np.concatenate(([0], np.flatnonzero(new) + 1))


def _runs(words: text_hash.Words, text: int, sums: np.ndarray, powers: np.ndarray, sentences: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, the first word (from 0) and the number of words of each run of a text."""
    low, high = words.bounds[text : text + 2]
    starts = np.append(_sentence_starts(words, text), high)
    stop = np.maximum(np.searchsorted(starts, starts[:-1] + least), np.arange(len(starts) - 1) + sentences)
    fits = stop < len(starts)
    a, b = starts[:-1][fits], starts[stop[fits]]
    if high - low >= PASSAGE:
        # the words alone decide whether a window holds a run, so one that touches its edges doesn't count
        windows = np.arange(low, high - PASSAGE + 1)
        bare = np.append(b, high + PASSAGE)[np.searchsorted(a, windows, side="right")] >= windows + PASSAGE
        at = np.arange(low, high - STRETCH + 1)
        hashes = (sums[at + STRETCH] - sums[at]) * powers[at]
        smallest = np.lib.stride_tricks.sliding_window_view(text_hash.mix(hashes), PASSAGE - STRETCH + 1).argmin(axis=1)
        more = np.unique((windows + smallest)[bare])
        a, b = np.concatenate((a, more)), np.concatenate((b, more + STRETCH))
    return text_hash.mix((sums[b] - sums[a]) * powers[a]).view(np.int64), (a - low).astype(np.int32), (b - a).astype(np.int32)


def _spans(sentences: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_hash.portions(batches):
            texts = batch.column("text").to_pylist()
            found = []
            for low, high in text_hash.blocks(texts):
                words = text_hash.words_of(texts[low:high])
                sums, down = text_hash.running_sums(words.hashes)
                found += [_runs(words, text, sums, down, sentences, least) for text in range(high - low)]
            kinds = (pa.int64(), pa.int32(), pa.int32())
            columns = [pa.array([x[k] for x in found], pa.list_(kind)) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("number"), batch.column("id"), *columns], ["number", "id", "run", "at", "n"])

    return run


def _without(text: bytes, covered: np.ndarray) -> str:
    """A text without the words from ``covered[i][0]``, ``covered[i][1]`` in number, and the white space after them."""
    starts = text_hash.words_of([text]).starts
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, covered[:, 0], 1)
    np.add.at(gone, covered.sum(axis=1), -1)
    gone = np.cumsum(gone[:-1]) > 0
    edges = np.concatenate(([0], starts[1:], [len(text)]))
    kept = edges[np.flatnonzero(np.diff(np.concatenate(([True], gone, [True]))))]
    return b"".join(text[a:b] for a, b in kept.reshape(-1, 2).tolist()).decode("utf-8", "replace")


@F.pandas_udf(T.StringType())
def _remaining(texts: pd.Series, covered: pd.Series) -> pd.Series:
    cut_out = lambda t, c: t if t is None or c is None else _without(t.encode(), np.array([(x["at"], x["n"]) for x in c]))
    return pd.Series([cut_out(t, c) for t, c in zip(texts, covered)], dtype=object)


def repeated_spans(rows: DataFrame, sentences: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """The repeated runs of each row that are not the first of their kind: ``(number, spans)``.

    ``rows`` are ``(number, id, text)``, each with a number of its own that stays the same when
    the table is read again.  ``spans`` lists the first word (``at``, from 0) and the number of
    words (``n``) of each.  The first occurrence is that in the smallest id, there in the row
    with the smallest number, and there the earliest; a null id comes before all others.  Rows
    without such runs are left out.
    """
    kind = rows.schema["id"].dataType.simpleString()
    plain = rows.select("number", "id", F.col("text").cast("binary").alias("text"))
    # found twice rather than kept: they take much more room than time
    runs = plain.mapInArrow(_spans(sentences, words), f"number long, id {kind}, run array<long>, at array<int>, n array<int>")
    each = runs.select("number", "id", F.inline(F.arrays_zip("run", "at", "n")))
    first = each.groupBy("run").agg(F.min(F.struct("id", "number", "at")).alias("first"), F.count("*").alias("times")).where("times > 1")
    first = cut(first.select("run", F.col("first.number").alias("in"), F.col("first.at").alias("from")))
    again = each.drop("id").join(first, "run").where((F.col("number") != F.col("in")) | (F.col("at") != F.col("from")))
    return again.groupBy("number").agg(F.sort_array(F.collect_set(F.struct("at", "n"))).alias("spans"))


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", report: str | None = None, **limits: int) -> DataFrame:
    """``docs`` without the words that repeat a passage seen earlier in the corpus.

    All rows and columns stay; only ``text`` changes, to an empty one if nothing is left.
    Null, empty and short texts stay as they are.  Rows may share an id or have none; each is
    a document of its own.  ``report`` names a column to add with the number of characters
    removed.
    """
    path = work_dir(docs.sparkSession, "numbered")  # numbers given anew at each reading could differ
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(path, compression="zstd")
    rows = docs.sparkSession.read.parquet(path)
    spans = repeated_spans(rows.select("number", F.col(f"row.`{id}`").alias("id"), F.col(f"row.`{text}`").alias("text")), **limits)
    found = rows.join(spans, "number", "left").select("row", _remaining(F.col(f"row.`{text}`"), "spans").alias("left"))
    columns = [F.col("left").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    if report:
        gone = F.coalesce(F.length(F.col(f"row.`{text}`")), F.lit(0)) - F.coalesce(F.length("left"), F.lit(0))
        columns.append(gone.cast("long").alias(report))
    return found.select(columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with its remaining text and the number of characters removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs, report="removed_chars")
