"""Words of Arrow text columns as arrays of 64-bit hashes, without Python strings.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return); A-Z count as a-z. UTF-8 never uses those bytes inside a character, so
words can be cut on bytes. Hashing a word is two reads of a running sum, so the
cost of a text is a few vector operations per byte whatever its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are taken in groups of about this many bytes, and scanned in blocks of about BLOCK.
GROUP_BYTES = 1 << 20
BLOCK = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Words:
    """Words of a group of texts: hashes and byte bounds, and where each text's words begin."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has words first[i]:first[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of n words, and where each text's runs begin.

        A text with one to n - 1 words has its whole word sequence as its one run;
        a text without words has none.
        """
        counts = self.counts()
        runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        first = np.concatenate(([0], np.cumsum(runs)))
        total = len(self.hashes)
        whole = max(total - n + 1, 0)
        rolled = np.zeros(whole, dtype=np.uint64)
        for k in range(n):
            rolled = rolled * np.uint64(_BASE) + self.hashes[k : k + whole]
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        short = np.repeat(counts < n, runs)
        out = np.zeros(len(at), dtype=np.uint64)
        out[~short] = rolled[at[~short]]
        for i in np.flatnonzero((counts > 0) & (counts < n)):
            h = np.uint64(counts[i])
            for w in self.hashes[self.first[i] : self.first[i + 1]]:
                h = np.uint64((int(h) * _BASE + int(w)) & 0xFFFFFFFFFFFFFFFF)
            out[first[i]] = h
        return mix(out), first


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of its rows; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``group_bytes`` of text each, at least one row."""
    _, bounds = text_buffers(column)
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + group_bytes, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words(column: pa.Array) -> Words:
    """The words of every text of a column."""
    raw, bounds = text_buffers(column)
    data = LOWER[raw]
    starts, ends, hashes = [], [], []
    cut_before = np.unique(bounds)
    at = 0
    while at < len(data):
        stop = _stop(data, at, min(at + BLOCK, len(data)))
        s, e, h = _block(data[at:stop], cut_before[np.searchsorted(cut_before, at) : np.searchsorted(cut_before, stop)] - at)
        starts.append(s + at)
        ends.append(e + at)
        hashes.append(h)
        at = stop
    start = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    return Words(
        data,
        np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64),
        start,
        np.concatenate(ends) if ends else start,
        np.searchsorted(start, bounds),
    )


def _stop(data: np.ndarray, at: int, stop: int) -> int:
    """The end of the block: after the first white space at or beyond ``stop``."""
    while stop < len(data):
        gap = np.flatnonzero(~_IS_WORD[data[stop - 1 : stop - 1 + BLOCK]])
        if len(gap):
            return stop + int(gap[0])
        stop = min(stop + BLOCK - 1, len(data))
    return stop


def _block(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word = _IS_WORD[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    opens[text_starts] = word[text_starts]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    before = text_starts[text_starts > 0] - 1
    closes[before] = word[before]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[: len(data)], out=total[1:])
    return start, end, mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
