"""Licences named in texts, by notices in plain words and by identifier tags.

All phrases are sought at once by an Aho-Corasick automaton over the words of a text.  Tags
such as ``SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0)`` hold an
expression, which is put into postfix order and evaluated.  Texts that are null or empty name no
licence; repeated rows are scanned each time; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices whose places are counted, as they read in lower case, and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, which only add labels.
MORE_NOTICES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "cc0 1 0": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: How freely a text may be used under each label: 1 for any use with a notice at most, 0 for none.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 1.0, "isc": 1.0, "zlib": 1.0, "bsd": 1.0, "bsl": 1.0, "apache": 1.0, "cc-by": 1.0,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2,
    "all-rights-reserved": 0.0,
}
#: What a licence gains by an exception (``WITH``), of what it lacks.
EXCEPTION = 0.5
#: The label of an identifier is the one it begins with.
_FAMILIES = sorted([*FREEDOM, "0bsd", "unlicense"], key=len, reverse=True)
_RENAMED = {"0bsd": "bsd", "unlicense": "public-domain"}
_TAG = "spdx-license-identifier:"
_EXPRESSION = re.compile(rb"[ \ta-z0-9.+:()-]*")
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
_RANK = {"or": 1, "and": 2, "with": 3}
#: Bytes that stand in no word become blanks, and A-Z become a-z.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class Terms(NamedTuple):
    """The licences that a text names, and how freely they let it be used together."""

    labels: frozenset[str]
    freedom: float


def _identifier(name: str) -> Terms:
    family = next((f for f in _FAMILIES if name == f or name.startswith((f + "-", f + "+"))), None)
    label = _RENAMED.get(family, family) or name.rstrip("+")
    return Terms(frozenset([label]), FREEDOM.get(label, 0.5))


def postfix(tokens: list[str]) -> list[str] | None:
    """An expression in postfix order, or None if it isn't well formed; ``with`` binds closest, then ``and``."""
    out, waiting, operand = [], [], True
    for token in tokens:
        if operand != (token == "(" or token not in _RANK and token != ")"):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif token in _RANK:
            while waiting and _RANK.get(waiting[-1], 0) >= _RANK[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand = True
        else:
            out.append(token)
            operand = False
    return None if operand or "(" in waiting else out + waiting[::-1]


def evaluate(expression: str) -> Terms | None:
    """The terms of a licence expression, or None if it isn't well formed.

    Of licences joined by ``or`` the freest counts, of those joined by ``and`` the strictest.
    """
    order, stack = postfix(_TOKEN.findall(expression.lower())), []
    for token in order or []:
        if token not in _RANK:
            stack.append(_identifier(token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(Terms(left.labels, left.freedom + EXCEPTION * (1 - left.freedom)))
        else:
            stack.append(Terms(left.labels | right.labels, (max if token == "or" else min)(left.freedom, right.freedom)))
    return stack[0] if stack else None


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrases, counted in ((NOTICES, True), (MORE_NOTICES, False)):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (len(phrase) + 1, label, counted))
    found.make_automaton()
    return found


def _tagged(text: bytes) -> Iterator[Terms]:
    """The terms of every well-formed tag; an expression ends with its line, or where a comment does."""
    low, at = text.lower(), 0
    while (at := low.find(_TAG.encode(), at)) >= 0:
        at += len(_TAG)
        tokens = _EXPRESSION.match(low, at).group().decode().split("--")[0]
        terms = evaluate(tokens) or evaluate(tokens.split()[0] if tokens.split() else "")
        if terms:
            yield terms


class Scan(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


def scan(text: bytes | None) -> Scan:
    """All notices and tags of a text; ``score`` is how freely it may be used, 0 where it names no licence."""
    words = (text or b"").translate(_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, named = [], set(), []
    word = seen = 0
    for end, (length, label, counted) in _automaton().iter(line):
        start = end - length
        named.append(Terms(frozenset([label]), FREEDOM[label]))
        if counted:
            # matches come by their ends, so one may begin before the last
            word += line.count(" ", seen, start) if start >= seen else -line.count(" ", start, seen)
            seen = start
            places.append(word)
            base.add(label)
    named += _tagged(text or b"")
    labels = set().union(*(t.labels for t in named))
    return Scan(len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), min((t.freedom for t in named), default=0.0))


def _scans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
    for batch in batches:
        found = [scan(text.as_py()) for text in batch.column("text")]
        columns = zip(*found) if found else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", *Scan._fields])


def licences(docs: DataFrame) -> DataFrame:
    """Scan ``docs`` ``(id, text)``: ``(id, n_words, n_base, first_word, last_word, base_labels, labels, score)``."""
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(_scans, schema)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each of ``documents`` names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return licences(docs).withColumnRenamed("id", "doc_id")
