"""Languages of words and documents by a linear-chain conditional random field.

Each word has a weight per language from its first and last letters, its letter groups and
the word itself; neighbouring words have learned transition weights.  Forward and backward
passes give every word a probability per language, so text that switches language is labelled
piece by piece.  A document's language is the one with the largest sum over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text_hash

#: Labelled documents to learn from for each language, at most (about), and the number of weights per language.
EXAMPLES, BUCKETS = 100, 1 << 16
#: Characters learned from one document: a passage at a place chosen by its hash, or all of a shorter one.
PASSAGE = 10_000
ROUNDS, TOGETHER = 12, 512
_LETTER = re.compile(r"[^\W\d_]")


def _features(words: text_hash.Words) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of each word's affixes and of the word itself, and of the group of three bytes at every place."""
    data = np.append(words.data, np.zeros(4, np.uint8)).astype(np.int64)
    data += 32 * ((data >= 65) & (data <= 90))
    bucket = lambda code, kind: ((code * 0x9E3779B1 + kind * 0x85EBCA6B) >> 7) % (BUCKETS - 1) + 1
    starts, ends = words.starts, words.ends
    affixes = [(words.hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1]
    head = tail = np.zeros(len(starts), np.int64)
    for n in range(1, 5):
        head, tail = head * 256 + data[starts + n - 1], tail * 256 + data[np.maximum(ends - n, 0)]
        if n > 1:
            long_enough = ends - starts >= n
            affixes += [np.where(long_enough, bucket(head, n), 0), np.where(long_enough, bucket(tail, n + 8), 0)]
    groups = bucket((data[:-4] << 16) + (data[1:-3] << 8) + data[2:-2], 20)
    return np.stack(affixes, axis=1), groups


def _word_weights(words: text_hash.Words, weights: np.ndarray) -> np.ndarray:
    """The weight of every word for every language."""
    affixes, groups = _features(words)
    sums = np.concatenate((np.zeros((1, weights.shape[1])), np.cumsum(weights[groups], axis=0, dtype=np.float64)))
    inner = np.maximum(words.ends - 2, words.starts)
    return weights[affixes].sum(axis=1) + sums[inner] - sums[words.starts]


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the labels of each place, and expected transitions, for sequences laid end to end.

    Sequences are sorted by length and worked through side by side.
    """
    ends = np.cumsum(lengths)
    out, moves = np.zeros_like(scores), np.zeros_like(transitions)
    order = np.argsort(-lengths, kind="stable")
    move = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    for low in range(0, len(order), TOGETHER):
        rows = order[low : low + TOGETHER]
        rows = rows[lengths[rows] > 0]
        if not len(rows):
            continue
        size, first = lengths[rows], ends[rows] - lengths[rows]
        live = np.searchsorted(-size, -np.arange(1, size[0] + 1), side="right")  # sequences that reach each step
        ahead = []
        state = np.full((len(rows), len(move)), 1.0)
        for t in range(size[0]):
            state = (state[: live[t]] @ move if t else state) * local[first[: live[t]] + t]
            state /= state.sum(axis=1, keepdims=True)
            ahead.append(state)
        back = np.ones((len(rows), len(move)))
        for t in range(size[0] - 1, -1, -1):
            at, n = first[: live[t]] + t, live[t]
            both = ahead[t] * back[:n]
            out[at] = both / both.sum(axis=1, keepdims=True)
            reach = back[:n] * local[at]
            if t:
                pair = ahead[t - 1][:n].T @ (reach / np.einsum("ni,ij,nj->n", ahead[t - 1][:n], move, reach)[:, None])
                moves += pair * move
            reach = reach @ move.T
            back[:n] = reach / reach.sum(axis=1, keepdims=True)
    return out, moves


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the probabilities of its words; ``(words, languages)``."""
        parts, lengths = [np.zeros((0, len(self.languages)), np.float32)], [np.zeros(0, np.int64)]
        for low, high in text_hash.blocks(texts):
            words = text_hash.words_of(texts[low:high])
            parts.append(_word_weights(words, self.weights).astype(np.float32))
            lengths.append(np.diff(words.bounds))
        sizes = np.concatenate(lengths)
        found, _ = marginals(np.concatenate(parts), sizes, self.transitions)
        ends = np.cumsum(sizes)
        return (found[a:b] for a, b in zip(ends - sizes, ends))


def fit(texts: list[bytes], labels: list[str], rounds: int = ROUNDS) -> LanguageModel:
    """Learn from texts of one language each.

    Stretches of the texts are strung together in mixed order, so that the transitions are
    learned from text that switches language.
    """
    languages = sorted(set(labels))
    words = text_hash.words_of(texts)
    truth = np.repeat([languages.index(x) for x in labels], np.diff(words.bounds))
    draw = np.random.default_rng(5)
    starts = [np.arange(a, b, 40) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    stretches = [np.arange(x, min(x + 40, b)) for part, b in zip(starts, words.bounds[1:]) for x in part]
    order = np.concatenate([stretches[i] for i in draw.permutation(len(stretches))])
    lengths = np.full(-(-len(order) // 400), 400)
    lengths[-1] = len(order) - 400 * (len(lengths) - 1)
    gold = np.eye(len(languages))[truth[order]]
    inner = np.flatnonzero(np.arange(len(order)) % 400)
    moved = gold[inner - 1].T @ gold[inner]

    affixes, groups = _features(words)
    inside = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.maximum(words.ends - 2 - words.starts, 0))])
    places = np.arange(inside[-1]) - np.repeat(inside[:-1] - words.starts, np.diff(inside))
    features = np.concatenate((affixes.ravel(), groups[places]))
    owners = np.concatenate((np.repeat(np.arange(len(affixes)), affixes.shape[1]), np.repeat(np.arange(len(affixes)), np.diff(inside))))
    weights, steps = np.zeros((BUCKETS, len(languages))), np.full((BUCKETS, len(languages)), 1.0)
    transitions, slope = np.zeros((len(languages),) * 2), np.full((len(languages),) * 2, 1.0)
    for _ in range(rounds):
        scores = _word_weights(words, weights)
        found, moves = marginals(scores[order], lengths, transitions)
        error = np.zeros_like(scores)
        error[order] = gold - found
        for k in range(len(languages)):
            gradient = np.bincount(features, error[owners, k], BUCKETS) - 0.1 * weights[:, k]
            gradient[0] = 0
            steps[:, k] += gradient**2
            weights[:, k] += 0.3 * gradient / np.sqrt(steps[:, k])
        gradient = moved - moves
        slope += gradient**2
        transitions += 0.5 * gradient / np.sqrt(slope)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def learn(docs: DataFrame, examples: int = EXAMPLES) -> LanguageModel | None:
    """Fit a model on about ``examples`` rows of ``(id, text, lang)`` for each language, or all if it has fewer.

    None if no row has both a language and a text with letters.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang", "id")
    shares = {r["lang"]: examples / r["count"] for r in known.groupBy("lang").count().collect()}
    if not shares:
        return None
    limits = docs.sparkSession.createDataFrame([(k, int(min(1, x) * (1 << 30))) for k, x in shares.items()], "lang string, most long")
    drawn = F.pmod(F.xxhash64("id", "text", F.lit(11)), F.lit(1 << 30)) < F.col("most")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    passage = F.substr("text", start, F.lit(PASSAGE)).alias("text")
    rows = known.join(F.broadcast(limits), "lang").where(drawn).select(passage, "lang", "id").distinct().orderBy("id", "lang", "text").collect()
    rows = [r for r in rows if _LETTER.search(r["text"])]
    return fit([r["text"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def _predictions(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageModel = model.value
        for batch in text_hash.portions(batches, megabytes=12):
            texts = batch.column("text").to_pylist()
            names, scores = [], []
            for text, found in zip(texts, known.label([None if t is None else t.encode() for t in texts])):
                if text is None or not _LETTER.search(text):
                    names.append("und")
                    scores.append(0.0)
                else:
                    mean = found.mean(axis=0)
                    names.append(known.languages[int(mean.argmax())])
                    scores.append(min(1.0, float(mean.max())))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of each text and its mean probability over the words: ``(id, lang_pred, score)``.

    Texts that are null or have no letter, and all texts if there is no model, are ``und`` with score 0.
    """
    kind = docs.schema["id"].dataType.simpleString()
    if model is None:
        return docs.select("id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("id", "text").mapInArrow(_predictions(shared), f"id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``; a third of them, by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text", "lang")
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 1
    return predict(docs, learn(docs.where(~held_out))).select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score")
