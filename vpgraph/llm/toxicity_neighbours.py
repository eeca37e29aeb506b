"""Toxicity by the nearest labelled examples.

Documents are TF-IDF vectors over the words that tell toxic examples from others, with one
small coordinate that all share, so that a single weak word doesn't decide.  Every document
finds its nearest examples by exact cosine: an inverted index keeps the largest weight of
each word per block of examples, and blocks whose bound can't reach the nearest found so
far are passed over.  Near examples vote with more weight, and the share of votes becomes a
probability by a monotone curve fitted on the examples themselves, each left out in turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut
from . import text_hash
from .bounded import sample
from .worker_memory import forget

#: Labelled documents of each label to learn from, and words to tell them apart, at most (about).
EXAMPLES, WORDS = 2500, 2000
NEIGHBOURS, SHARED, BLOCK = 15, 3.0, 64
_PLAIN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _terms(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each text, without marks at either end, and how often each occurs."""
    for low, high in text_hash.blocks(texts):
        words = text_hash.words_of(texts[low:high])
        starts, ends = words.starts.copy(), words.ends.copy()
        for _ in range(4):
            starts += ~_PLAIN[words.data[starts]] & (starts < ends - 1)
            ends -= ~_PLAIN[words.data[ends - 1]] & (starts < ends - 1)
        hashes = words.between(starts, ends)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield hashes[a:b]


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_hash.portions(batches):
        found = [np.unique(x, return_counts=True) for x in _terms(batch.column("text").to_pylist())]
        columns = [pa.array([k.view(np.int64) for k, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("toxic"), *columns], ["id", "toxic", "terms", "times"])


def _known(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` (sorted) of the terms found there, and how often each occurs."""
    at = np.minimum(np.searchsorted(words, terms), len(words) - 1)
    return np.unique(at[words[at] == terms], return_counts=True)


def _telling(words: np.ndarray):
    """Only the terms found in ``words``, by their places there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, times = [], []
            for terms, n in zip(batch.column("terms"), batch.column("times")):
                terms, n = terms.values.to_numpy().view(np.uint64), n.values.to_numpy()
                at = np.minimum(np.searchsorted(words, terms), len(words) - 1)
                found = words[at] == terms
                places.append(at[found])
                times.append(n[found])
            columns = [pa.array(x, pa.list_(pa.int64())) for x in (places, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("toxic"), *columns], ["id", "toxic", "terms", "times"])

    return run


def _document_counts(words: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        counts = np.zeros(len(words), np.int64)
        for batch in text_hash.portions(batches):
            for terms in _terms(batch.column("text").to_pylist()):
                counts[_known(terms, words)[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(counts)], ["word", "docs"])

    return run


def monotone(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising step curve that fits the labels best."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []  # highest score, sum of weights, sum of weighted labels
    for s, y, w in zip(scores[order], labels[order], weights[order]):
        pools.append([s, w, w * y])
        while len(pools) > 1 and (pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1] or pools[-2][0] == pools[-1][0]):
            s, w, y = pools.pop()
            pools[-1] = [s, pools[-1][1] + w, pools[-1][2] + y]
    return np.array([p[0] for p in pools]), np.array([p[2] / p[1] for p in pools])


@dataclass
class Neighbours:
    """Labelled examples behind a block-max index; the last word is the coordinate that all share."""

    words: np.ndarray
    rarity: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    stands_for: np.ndarray
    weights: np.ndarray | None = None  # word, block, place in the block
    tops: np.ndarray | None = None  # word, block
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def vector(self, places: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and unit-length weights of a document."""
        weights = np.append((1 + np.log(times)) * self.rarity[places], SHARED)
        return np.append(places, len(self.words)), (weights / np.sqrt((weights**2).sum())).astype(np.float32)

    def index(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Index the examples; those of like words share blocks."""
        order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()], float(vectors[i][1].max()), i))
        blocks = -(-len(order) // BLOCK)
        dense = np.zeros((len(self.words) + 1, blocks * BLOCK), np.float32)
        for place, i in enumerate(order):
            dense[vectors[i][0], place] = vectors[i][1]
        self.ids, self.toxic, self.stands_for = self.ids[order], self.toxic[order], self.stands_for[order]
        self.weights = dense.reshape(len(dense), blocks, BLOCK)
        self.tops = self.weights.max(axis=2)

    def nearest(self, places: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, and all as near as the last of them, with their cosines."""
        bounds = weights @ self.tops[places]
        order = np.argsort(-bounds, kind="stable")
        found, cosines, reach, at, step = [], [], -1.0, 0, 2
        while at < len(order) and bounds[order[at]] >= reach - 1e-6:
            part = order[at : at + step]
            part = part[bounds[part] >= reach - 1e-6]
            near = np.tensordot(weights, self.weights[places[:, None], part], 1).ravel()
            rows = (part[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            real = (rows < len(self.ids)) & (rows != without)
            found.append(rows[real])
            cosines.append(near[real])
            near = np.concatenate(cosines)
            if len(near) >= NEIGHBOURS:
                reach = float(np.partition(near, len(near) - NEIGHBOURS)[len(near) - NEIGHBOURS])
            at, step = at + step, 2 * step
        rows, near = np.concatenate(found), np.concatenate(cosines)
        close = near >= reach - 1e-6
        return rows[close], near[close]

    def share(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the votes; each example stands for as many as it was drawn from."""
        votes = cosines**2 * self.stands_for[rows]
        return float((votes * self.toxic[rows]).sum() / votes.sum()) if len(rows) else 0.0


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, words: int = WORDS) -> Neighbours:
    """An index of labelled examples.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``toxic``.  Labels other than 0
    and 1 are left out.  Word frequencies are those of all documents.
    """
    labels = cut(labels.where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    totals = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    chosen = cut(sample(labels.where("toxic = 1"), "id", examples).unionAll(sample(labels.where("toxic = 0"), "id", examples)))
    known = cut(docs.select("id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "id").mapInArrow(
        _example_terms, f"id {docs.schema['id'].dataType.simpleString()}, toxic int, terms array<long>, times array<long>"
    ))
    drawn = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    # how much likelier a word is in toxic examples, as a log-likelihood ratio
    p1, p0 = (F.expr(f"(n{y} + 0.5D) / {drawn.get(y, 0) + 1}") for y in (1, 0))
    gain = F.col("n1") * F.log(p1 / p0) + (drawn.get(1, 0) - F.col("n1")) * F.log((1 - p1) / (1 - p0))
    counts = known.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
    telling = counts.where(p1 > p0).withColumn("gain", gain).where("gain > 4").orderBy(F.desc("gain"), "term").limit(words)
    vocabulary = np.sort(np.array([r[0] for r in telling.select("term").collect()] or [0], np.int64).view(np.uint64))

    seen = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_document_counts(vocabulary), "word long, docs long")
    frequency = np.zeros(len(vocabulary))
    for word, n in seen.groupBy("word").agg(F.sum("docs")).collect():
        frequency[word] = n
    rarity = np.log((1 + docs.count()) / (1 + frequency)) + 1
    telling = known.mapInArrow(_telling(vocabulary), known.select("id", "toxic", "terms", "times").schema)
    rows = telling.orderBy("id").collect()
    toxic = np.array([r["toxic"] for r in rows], float)
    stands_for = np.array([totals[r["toxic"]] / drawn[r["toxic"]] for r in rows])
    model = Neighbours(vocabulary, rarity, np.array([r["id"] for r in rows]), toxic, stands_for)
    vectors = [model.vector(np.array(r["terms"], np.int64), np.array(r["times"], float)) for r in rows]
    if rows:
        model.index(vectors)
        dense = model.weights.reshape(len(vocabulary) + 1, -1)
        shares = []
        for i in range(len(rows)):
            places = np.flatnonzero(dense[:, i])
            shares.append(model.share(*model.nearest(places, dense[places, i], without=i)))
        model.curve = monotone(np.array(shares), model.toxic, model.stands_for)
    return model


def _scores(model, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        index: Neighbours = model.value
        quiet = None
        for batch in text_hash.portions(batches):
            scores, evidence = [], []
            for terms in _terms(batch.column("text").cast(pa.binary()).to_pylist()):
                places, times = _known(terms, index.words)
                if len(places) or quiet is None:
                    rows, cosines = index.nearest(*index.vector(places, times))
                    best = np.lexsort((rows, -cosines))[:3]
                    found = float(np.interp(index.share(rows, cosines), *index.curve)), index.ids[rows[best]]
                    quiet = quiet if len(places) else found
                else:
                    found = quiet
                scores.append(found[0])
                evidence.append(found[1])
            found = [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(batch.column("id").type))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *found], [*keep, "score", "evidence"])

    return run


def score(docs: DataFrame, model: Neighbours, keep: Sequence[str] = ("id",)) -> DataFrame:
    """The probability that each document is toxic, and the ids of its nearest examples: ``(*keep, score, evidence)``.

    ``docs`` has ``id`` and ``text``; ``keep`` names the columns to pass on, so that rows can be
    chosen by their score without a join.  Null and empty texts score like other documents
    without telling words.  Without any example all scores are 0.
    """
    kind = docs.schema["id"].dataType
    if model.curve is None:
        return docs.select(*keep, F.lit(0.0).alias("score"), F.array().cast(T.ArrayType(kind)).alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = [T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(kind))]
    schema = T.StructType([*(docs.schema[c] for c in keep), *found])
    return docs.select(*dict.fromkeys(("id", "text", *keep))).mapInArrow(_scores(shared, list(keep)), schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all of ``documents``; a quarter of them, by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    return score(docs, learn(docs, labels.where(~held_out))).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )
