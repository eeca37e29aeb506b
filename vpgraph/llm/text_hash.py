"""Hashes of words and word runs of many texts at once.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z.  All words of a batch are hashed together:
prefix sums of a polynomial over the bytes give the hash of any stretch without a
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .worker_memory import give_back

_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


@cache
def _space() -> np.ndarray:
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return space


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = _BLOCK_BYTES
    while size < n:
        size *= 2
    return _powers(size)


def blocks(texts: Sequence[bytes | None]) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about a megabyte of text each; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"") + 1
        if i > start and size + n > _BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", megabytes: int = 4) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about so many megabytes of text, so that little of it is held as Python objects.

    Memory that is free before the first and after each of them goes back to the system.
    """
    give_back()
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // (megabytes << 20)
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(low, high - low)
            give_back()


class Words(NamedTuple):
    """The words of some texts, in order."""

    hashes: np.ndarray
    #: Where each text's words begin, with one more entry at the end.
    bounds: np.ndarray
    #: First byte of each word, and the byte after its last, in ``data``.
    starts: np.ndarray
    ends: np.ndarray
    #: All texts with a blank after each, and the first byte of each text, with one more entry at the end.
    data: np.ndarray
    offsets: np.ndarray
    #: Prefix sums over the bytes.
    sums: np.ndarray

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of stretches of bytes."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers_for(len(self.data) + 1)[1][starts])


def words_of(texts: Sequence[bytes | None], fold: bool = True) -> Words:
    """Find and hash all words of some texts; with ``fold``, A-Z count as a-z."""
    joined = b" ".join([t or b"" for t in texts]) + b" "
    data = np.frombuffer(joined, np.uint8)
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    word = np.concatenate(([False], ~_space()[data]))
    edge = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edge[::2], edge[1::2]
    up, down = _powers_for(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_codes(fold)[data] * up[: len(data)], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets, sums)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words; fewer words than that give none."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    n = len(words) - length + 1
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def shingle_sets(texts: Sequence[bytes | None], length: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word runs of ``length``.

    A text of fewer words has its whole sequence as its one run; one without words has none.
    """
    for low, high in blocks(texts):
        words, bounds = words_of(texts[low:high])[:2]
        runs = run_hashes(words, length)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= length:
                yield np.unique(runs[a : b - length + 1])
            else:
                yield run_hashes(words[a:b], int(b - a)) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64)


def running_sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums ``s`` and factors ``f`` such that ``(s[b] - s[a]) * f[a]`` hashes the words from a to b."""
    up, down = _powers_for(len(words) + 1)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64))), down
