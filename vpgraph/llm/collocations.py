"""Phrases whose words stand together far more often than chance would have it, per language.

Phrases are counted length by length.  A phrase can only be frequent if the phrases of one word
less at its start and at its end are, so a filter of fixed size holds the frequent ones of the
length before.  What passes it is first counted by hash on the bits of another such filter; only
phrases on bits with enough of them can be frequent, and are counted one by one.  Within a task,
a trie of word ids over hash containers does so; beyond a bound, whole subtrees leave it as sorted
runs, which Spark merges.  Runs are dealt by the whole phrase and not by its first words, since phrases with
a common beginning may be a large share of all.

Word ids are 64-bit hashes; two of a billion words share one with odds of about 1 in 40.

Texts that are null or hold no word count for nothing; repeated rows count each time; an empty
table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut, settle
from . import text_hash

LEAST, LONGEST, RANKS = 100, 5, 2000
#: Bits of the filter of frequent phrases: 8 MB, however many phrases there are.
FILTER_BITS = 1 << 26
#: Bits of a filter that are counted together.
BLOCK = 1 << 14
#: Entries of a container before it bursts, and of a whole trie before subtrees leave it.
BURST, MOST = 4096, 400_000
#: Word ids in a row of the table of frequent words, about, and rows counted at once.
ROW, SLICE = 256, 4000
#: Pieces end at these marks and at line ends.
_MARKS = bytes.maketrans(b".,;:!?", b"\n" * 6)
_WORD = 8


class _Branch(dict):
    """Children by the next word id."""


class PhraseTrie:
    """Counts of phrases, which are given as big-endian 64-bit word ids end to end.

    Below the first word lie hash containers of what follows; one of more than ``burst``
    entries becomes a branch with a container for each next word.
    """

    def __init__(self, burst: int = BURST):
        self.root, self.burst, self.sizes = _Branch(), burst, Counter()

    def __len__(self) -> int:
        return self.sizes.total()

    def add(self, phrase: bytes, times: int) -> None:
        node, at = self.root, 0
        while type(node) is _Branch:
            above, word = node, phrase[at : at + _WORD]
            at += _WORD
            node = above.setdefault(word, {})
        rest = phrase[at:]
        known = node.get(rest)
        node[rest] = times + (known or 0)
        if known is None:
            self.sizes[phrase[:_WORD]] += 1
            if len(node) > self.burst and len(rest) > _WORD:
                above[word] = parts = _Branch()
                for key, n in node.items():
                    parts.setdefault(key[:_WORD], {})[key[_WORD:]] = n

    def take(self, keep: int) -> Iterator[tuple[bytes, int]]:
        """Remove the largest subtrees until at most ``keep`` entries are left; their phrases, sorted, with their counts."""
        left, chosen = len(self), []
        for word, n in self.sizes.most_common():
            if left <= keep:
                break
            chosen.append(word)
            left -= n
        for word in sorted(chosen):
            del self.sizes[word]
            yield from self._sorted(word, self.root.pop(word))

    def _sorted(self, start: bytes, node: dict) -> Iterator[tuple[bytes, int]]:
        for key in sorted(node):
            below = node[key]
            if isinstance(below, dict):
                yield from self._sorted(start + key, below)
            else:
                yield start + key, below


def _language_ids(langs: Iterable[str]) -> dict[str, np.uint64]:
    codes = {x: x.encode() + b"\x01" for x in set(langs)}
    return {x: text_hash.words_of([code], fold=False).between(np.array([0]), np.array([len(code)]))[0] for x, code in codes.items()}


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[text_hash.Words, np.ndarray, np.ndarray, list[str]]]:
    """For blocks of texts: their words, the words' ids, whether each word begins a piece, and the texts' languages.

    The id of a word depends on its language, so that phrases of several languages never mix.
    """
    texts, langs = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist()
    known = _language_ids(langs)
    for low, high in text_hash.blocks(texts):
        words = text_hash.words_of([(t or b"").translate(_MARKS) + b"\n" for t in texts[low:high]])
        language = np.array([known[x] for x in langs[low:high]], np.uint64)
        ids = text_hash.mix(words.hashes + np.repeat(language, np.diff(words.bounds)))
        ids[ids == 0] = 1
        ends = np.cumsum((words.data >= 10) & (words.data <= 13))[words.starts]
        yield words, ids, np.append(True, ends[1:] != ends[:-1])[: len(ids)], langs[low:high]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word id occurs, and under the id of each language, how many words it has."""
    for batch in text_hash.portions(batches):
        for words, ids, _, langs in _pieces(batch):
            found, n = np.unique(ids, return_counts=True)
            totals: Counter[str] = Counter()
            for lang, size in zip(langs, np.diff(words.bounds).tolist()):
                totals[lang] += size
            known = _language_ids(langs)
            languages = np.array([known[x] for x in totals], np.uint64)
            columns = np.append(found, languages).view(np.int64), np.append(n, list(totals.values())).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "n"])


def _positions(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64)


def frequent_filter(found: DataFrame) -> np.ndarray:
    """A bit for every hash in the column ``key``: at most a million rows of 64 bits reach the driver."""
    place = F.pmod("key", F.lit(FILTER_BITS))
    bits = found.groupBy(F.floor(place / 64).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(key, {FILTER_BITS}) % 64 as int)))").alias("bits"))
    words, rows = np.zeros(FILTER_BITS // 64, np.uint64), bits.toArrow()
    words[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return words


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = _positions(keys)
    return (bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def _frequent_words(known):
    """Texts as the ids of their frequent words, and rows that say what the ids stand for.

    A 0 stands wherever other words or the end of a piece lie between.  A row of ids is short
    (unless a piece is long), so that no batch of rows is large.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in text_hash.portions(batches):
            for words, ids, begins, langs in _pieces(batch):
                kept = np.flatnonzero(_passes(bits, ids))
                piece = np.cumsum(begins)
                apart = np.append(True, (np.diff(kept) > 1) | (np.diff(piece[kept]) > 0))[: len(kept)]
                alone = apart & np.append(apart[1:], True)[: len(kept)]  # in no phrase of frequent words
                flat = np.insert(ids[kept[~alone]], np.flatnonzero(apart[~alone]), 0)
                gaps = np.flatnonzero(flat == 0)
                cuts = np.unique(np.concatenate(([0], gaps[np.searchsorted(gaps, np.arange(ROW, gaps[-1], ROW))], [len(flat)]))) if len(gaps) else np.zeros(1, np.int64)
                rows = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat.view(np.int64)))

                named, first = np.unique(ids[kept], return_index=True)
                at = kept[first]
                owner = np.searchsorted(words.bounds, at, side="right") - 1
                data = words.data.tobytes()
                spelt = [data[a:b].lower() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                languages = _language_ids(langs)
                own = [langs[i] for i in owner.tolist()] + list(languages)
                numbers = np.append(named, np.array(list(languages.values()), np.uint64)).view(np.int64)
                none = len(rows) * [None]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([rows, pa.nulls(len(own), rows.type)]),
                        pa.array(none + own, pa.string()),
                        pa.array(none + spelt + [b""] * len(languages), pa.binary()).cast(pa.string()),
                        pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(numbers)]),
                    ],
                    ["ids", "lang", "word", "id"],
                )

    return run


def _as_rows(counted: list[tuple[bytes, int]], length: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join([p for p, _ in counted]), ">u8").astype(np.uint64).reshape(-1, length)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, ids.size + 1, length), pa.int32()), pa.array(ids.ravel().view(np.int64)))
    return pa.RecordBatch.from_arrays([lists, pa.array(_key(list(ids.T)).view(np.int64)), pa.array([n for _, n in counted], pa.int64())], ["ids", "key", "n"])


def _key(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the ids at the same place of all arrays."""
    total = np.zeros(len(words[0]), np.uint64)
    for ids in words:
        total = text_hash.mix(total + ids)
    return total


def _occurrences(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[np.ndarray]]:
    """All phrases of ``length`` frequent words: for each place in a phrase, the ids there."""
    for batch in batches:
        for low in range(0, batch.num_rows, SLICE):
            ids = np.append(batch.column("ids").slice(low, SLICE).flatten().to_numpy().view(np.uint64), np.uint64(0))
            at = np.arange(max(0, len(ids) - length + 1))
            for k in range(length):
                at = at[ids[at + k] != 0]
            yield [ids[at + k] for k in range(length)]


def _tally(length: int, known):
    """How many phrases fall on each bit of the filter, as ``(block, places, counts)``; counts beyond 255 are 255."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros(FILTER_BITS, np.uint8)
        for columns in _occurrences(batches, length):
            if known is not None:
                both = _passes(known.value, _key(columns[:-1])) & _passes(known.value, _key(columns[1:]))
                columns = [c[both] for c in columns]
            at, n = np.unique(_positions(_key(columns)), return_counts=True)
            tally[at] = np.minimum(tally[at] + n, 255)
        at = np.flatnonzero(tally)
        edges = np.searchsorted(at, np.arange(0, FILTER_BITS + 1, BLOCK))
        filled = np.flatnonzero(np.diff(edges))
        places, counts = (at % BLOCK).astype("<u2"), tally[at]
        for low in range(0, len(filled), 1024):
            blocks = filled[low : low + 1024].tolist()
            parts = [[x[edges[i] : edges[i + 1]].tobytes() for i in blocks] for x in (places, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), *(pa.array(x, pa.binary()) for x in parts)], ["block", "places", "counts"])

    return run


def _full_bits(least: int):
    """The bits on which at least ``least`` phrases fall, for all blocks of a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, places, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "places", "counts"))):
                total = sums.setdefault(block, np.zeros(BLOCK, np.uint8))
                at = np.frombuffer(places, "<u2")
                total[at] = np.minimum(total[at].astype(np.uint16) + np.frombuffer(counts, np.uint8), 255)
        full = {block: np.packbits(total >= min(least, 255), bitorder="little").tobytes() for block, total in sums.items()}
        yield pa.RecordBatch.from_arrays([pa.array(full.keys(), pa.int32()), pa.array(full.values(), pa.binary())], ["block", "bits"])

    return run


def crowded_filter(texts: DataFrame, length: int, known, least: int) -> np.ndarray:
    """A filter that all phrases of ``length`` words with ``least`` occurrences pass, and few others while the corpus is small against it."""
    tallies = texts.mapInArrow(_tally(length, known), "block int, places binary, counts binary")
    found = tallies.repartition("block").mapInArrow(_full_bits(least), "block int, bits binary").toArrow()
    words = np.zeros((FILTER_BITS // BLOCK, BLOCK // 64), np.uint64)
    for block, bits in zip(found.column("block").to_pylist(), found.column("bits").to_pylist()):
        words[block] = np.frombuffer(bits, np.uint64)
    return words.ravel()


def _count_phrases(length: int, crowded, most: int = MOST):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def leave(keep: int) -> Iterator[pa.RecordBatch]:
            counted = list(trie.take(keep))
            for a in range(0, len(counted), 50_000):
                yield _as_rows(counted[a : a + 50_000], length)

        for columns in _occurrences(batches, length):
            keys = _key(columns)
            chosen = np.flatnonzero(_passes(crowded.value, keys))
            _, first, n = np.unique(keys[chosen], return_index=True, return_counts=True)
            phrases = np.stack([c[chosen[first]] for c in columns], axis=1).astype(">u8").tobytes()
            for i, times in enumerate(n.tolist()):
                trie.add(phrases[i * length * _WORD : (i + 1) * length * _WORD], times)
            if len(trie) > most:
                yield from leave(most // 2)
        yield from leave(0)

    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count the phrases of ``docs`` ``(text, lang)``.

    Returns the number of words of each language ``(lang, total)``, the frequent words
    ``(lang, word, id, n)`` and the frequent phrases ``(ids, n)`` of one word and more.
    """
    spark = docs.sparkSession
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = cut(docs.mapInArrow(_count_words, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    shared = spark.sparkContext.broadcast(frequent_filter(counts.select(F.col("id").alias("key"))))
    table = settle(docs.mapInArrow(_frequent_words(shared), "ids array<long>, lang string, word string, id long"))
    shared.unpersist()
    texts = table.where("ids is not null").select("ids")
    names = table.where("id is not null").groupBy("id").agg(F.min(F.struct("lang", "word")).alias("name"))
    words = cut(counts.join(names, "id").select("name.lang", "name.word", "id", "n"))
    totals, words = words.where("word = ''").select("lang", F.col("n").alias("total")), words.where("word <> ''")
    found, known = [words.select(F.array("id").alias("ids"), "n")], None
    for length in range(2, longest + 1):
        crowded = spark.sparkContext.broadcast(crowded_filter(texts, length, known, least))
        runs = texts.mapInArrow(_count_phrases(length, crowded), "ids array<long>, key long, n long")
        level = cut(runs.groupBy("ids", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        crowded.unpersist()
        found.append(level.select("ids", "n"))
        if known is not None:
            known.unpersist()
        if length < longest:
            known = spark.sparkContext.broadcast(frequent_filter(level))
    return totals, words, reduce(DataFrame.unionAll, found)


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, ranks: int = RANKS) -> DataFrame:
    """The first ``ranks`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least ``least``, is cut where it
    holds together least: ``score`` is a thousand times ``a * n / (l * r)``, rounded down, for parts
    that occur ``l`` and ``r`` times among ``n`` words.  Phrases that only occur within one longer
    phrase are left out.  Ties go to the more frequent phrase, then to the first in byte order.
    """
    totals, words, counts = frequent_phrases(docs, least, longest)
    counts = cut(counts)
    phrases = counts.where("size(ids) > 1").withColumnRenamed("n", "a")
    # a phrase within a longer one that is as frequent is also within one of a single word more
    wider = phrases.where("size(ids) > 2").select(F.explode(F.expr("array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids) - 1))")).alias("ids"), F.col("a").alias("within"))
    phrases = phrases.join(wider.groupBy("ids").agg(F.max("within").alias("within")), "ids", "left").where("within is null or within < a")
    cuts = phrases.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k")).select(
        "*", F.expr("slice(ids, 1, k)").alias("first"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("rest")
    )
    parts = cuts.join(counts.select(F.col("ids").alias("first"), F.col("n").alias("l")), "first").join(counts.select(F.col("ids").alias("rest"), F.col("n").alias("r")), "rest")
    languages = words.select("lang", "id").join(totals, "lang")
    scored = parts.withColumn("id", F.col("ids")[0]).join(languages.withColumnRenamed("total", "n"), "id")
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    scored = scored.withColumn("score", F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})"))
    weakest = scored.groupBy("lang", "ids", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "ids", "a", "n", "cut.score", "cut.l", "cut.r")
    order = [F.desc("score"), F.desc("a")]
    near = cut(weakest.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= ranks))
    spelt = near.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
    spelt = spelt.groupBy("ids").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = near.join(spelt, "ids").withColumn("phrase", F.expr("array_join(words.word, ' ')"))
    last = Window.partitionBy("lang").orderBy(*order, "phrase")
    return named.withColumn("rank", F.row_number().over(last).cast("long")).where(F.col("rank") <= ranks).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang"))
