"""Vectorised hashes of words and word n-grams over Arrow string columns.

A word is a maximal run of bytes other than ASCII white space (space, and the
control characters 0x09 to 0x0D); ASCII capitals count as lower case unless told otherwise. All work is
numpy over the column's own byte buffer, so no Python string is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20  # hashed at a time, so that temporary arrays stay small

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"): ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES[_FOLD]
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SEGMENT_BYTES)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            step = np.full(size, base, np.uint64)
            step[0] = 1
            both.append(np.multiply.accumulate(step))
        _powers = tuple(both)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row begins in them; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = texts.buffers()
    bounds = np.frombuffer(starts, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; ``space`` tells for each byte value whether it parts words."""
    if len(data) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inner = ~space[data]
    begins = inner.copy()
    begins[1:] &= ~inner[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = inner[cuts]
    ends = inner.copy()
    ends[:-1] &= ~inner[1:]
    ends[cuts - 1] = inner[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of the bytes from each ``first`` to its ``last``; with ``fold``, ASCII capitals count as lower case."""
    codes = _FOLDED_CODES if fold else _BYTE_CODES
    out = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(last, first[at] + SEGMENT_BYTES, "right")))
        lo, hi = first[at], last[to - 1]
        power, inverse = _base_powers(int(hi - lo))
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[data[lo:hi]] * power[: hi - lo], out=total[1:])
        out[at:to] = (total[last[at:to] - lo] - total[first[at:to] - lo]) * inverse[first[at:to] - lo]
        at = to
    return mix(out)


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, row after row, and the index of each row's first word (plus the end)."""
    data, bounds = text_bytes(texts)
    first, last = word_spans(data, bounds)
    return span_hashes(data, first, last, fold), np.searchsorted(first, bounds)


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words, row after row, and each row's first index (plus the end).

    A row with fewer than ``n`` words, but at least one, has its whole sequence as its only run.
    """
    words, rows = word_hashes(texts)
    counts = np.diff(rows)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    if starts[-1] == 0:
        return np.empty(0, np.uint64), starts
    at = np.arange(starts[-1]) + np.repeat(rows[:-1] - starts[:-1], runs)
    left = np.repeat(np.minimum(counts, n), runs)
    out = left.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for k in range(n):
        step = mix(out * np.uint64(_BASE) + padded[at + k])
        out = step if k == 0 else np.where(left > k, step, out)
    return out, starts
