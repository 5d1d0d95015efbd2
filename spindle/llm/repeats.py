"""Runs of words that repeat with a period, found in a grammar of each text.

Re-Pair replaces the pairs of neighbouring symbols that occur most often in a text by new symbols, until
no pair is left that occurs twice. Each symbol stands for two parts with a boundary between them, and
what is left of the text is halved again and again, so that it has boundaries too. Every run
crosses the boundary of the smallest symbol that holds all of it. So a symbol's runs are looked for
once, at its boundary alone, and then copied to all places where the symbol occurs. Of copies
that lie inside a longer run of their period, only the longer one stays.

All texts of a batch are worked on together, in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .columns import add_columns
from .words import mix, word_hashes

LEAST_WORDS = 24  # of a run
LEAST_PERIODS = 3  # that a run goes through
#: A run reaches so far to one side of any place in it that, one period on, as many words are equal again.
_SEED = LEAST_WORDS // 6
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PRIMES = ((1 << 31) - 1, (1 << 31) - 19)


def grammar(words: np.ndarray, rows: np.ndarray, least: int = LEAST_WORDS):
    """Re-Pair on the word ids of all texts; text ``k`` holds the words from ``rows[k]`` to ``rows[k + 1]``.

    A round replaces every pair that is more frequent than those that overlap it. Returns, for each place where
    a symbol of ``least`` words or more occurs, the symbol, its begin, boundary and end, and where each remaining
    symbol begins. Words of different texts must differ, so that no pair is counted across texts.
    """
    n = len(words)
    symbols, begin = words.copy(), np.arange(n + 1)
    open_end = np.ones(n, bool)  # whether the next symbol is of the same text
    open_end[rows[1:][rows[1:] > 0] - 1] = False
    live = open_end.copy()  # pairs that may occur twice
    found = []
    while True:
        at = np.flatnonzero(live)
        left, right = symbols[at], symbols[at + 1]
        pairs = mix(left * _STEP + right)
        if (same := left == right).any():  # of a symbol's repetitions, every second one begins a pair
            equal = np.zeros(len(symbols), bool)
            equal[at[same]] = True
            first = np.maximum.accumulate(np.where(equal, -1, np.arange(len(symbols))))
            odd = (at - first[at])[same] % 2 == 0
            free = np.ones(len(at), bool)
            free[np.flatnonzero(same)[odd]] = False
        else:
            free = np.ones(len(at), bool)
        _, name, count = np.unique(pairs[free], return_inverse=True, return_counts=True)
        often = count[name] > 1
        if not often.any():
            break
        rank = np.zeros(len(symbols) + 2, np.int64)  # shifted by one, so that every pair has neighbours
        rank[at[free][often] + 1] = (count * len(count) + np.arange(len(count)))[name][often] + 1
        here = rank[1:-1]
        taken = np.flatnonzero((here > 0) & (here > rank[:-2]) & (here > rank[2:]))
        large = begin[taken + 2] - begin[taken] >= least
        made = pairs[np.searchsorted(at, taken)]
        found.append((made[large], begin[taken][large], begin[taken + 1][large], begin[taken + 2][large]))
        # Pairs seen once stay so unless a neighbour changes.
        live[:] = False
        live[at[free][often]] = True
        live[at[~free]] = True
        live[taken] = True
        live[taken[taken > 0] - 1] = True
        open_end[taken] = open_end[taken + 1]
        symbols[taken] = made
        keep = np.ones(len(symbols) + 1, bool)
        keep[taken + 1] = False
        begin = begin[keep]
        symbols, open_end, live = symbols[keep[:-1]], open_end[keep[:-1]], live[keep[:-1]]
        live &= open_end
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.uint64)] + [np.empty(0, np.int64)] * 3
    return *columns, begin


def halves(begin: np.ndarray, rows: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, boundary and end of each part that comes from halving texts between their remaining symbols."""
    lo, hi = np.searchsorted(begin, rows[:-1]), np.searchsorted(begin, rows[1:])
    parts = []
    while True:
        wide = (hi - lo > 1) & (begin[hi] - begin[lo] >= least)
        lo, hi = lo[wide], hi[wide]
        if not len(lo):
            break
        # The symbol boundary nearest the middle, by words.
        middle = np.clip(np.searchsorted(begin, (begin[lo] + begin[hi]) // 2), lo + 1, hi - 1)
        parts.append((begin[lo], begin[middle], begin[hi]))
        lo, hi = np.concatenate([lo, middle]), np.concatenate([middle, hi])
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else (np.empty(0, np.int64),) * 3


class _Equal:
    """How far two places of the word sequence agree, by checksums of all its beginnings modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(_PRIMES, (911382323, 972663749)):
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * np.uint64(pow(base, len(power), prime)) % np.uint64(prime)])
            codes = words % np.uint64(prime) * power[: len(words)] % np.uint64(prime)
            self.sums.append(np.concatenate([[0], np.cumsum(codes) % np.uint64(prime)]).astype(np.uint64))
            self.powers.append(power)

    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` on equal those from ``b`` on, which is later."""
        out = np.ones(len(a), bool)
        for prime, sums, power in zip(map(np.uint64, _PRIMES), self.sums, self.powers):
            left, right = sums[a + size] + prime - sums[a], sums[b + size] + prime - sums[b]
            out &= left % prime * power[b - a] % prime == right % prime
        return out

    def ahead(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, or with ``back`` before them; ``most`` at most."""
        known, size = np.zeros(len(a), np.int64), np.maximum(most, 0)
        step = 1 << int(size.max(initial=0)).bit_length()
        while step:
            more = known + step
            fits = np.flatnonzero(more <= size)
            shift = more[fits] if back else 0
            good = fits[self._same(a[fits] - shift, b[fits] - shift, more[fits])]
            known[good] = more[good]
            step >>= 1
        return known


def crossing_runs(words: np.ndarray, equal: _Equal, begin: np.ndarray, boundary: np.ndarray, end: np.ndarray):
    """Part, begin, end and period of the runs across each part's boundary, as far as the part shows them."""
    seeds = words.copy()
    for k in range(1, _SEED):
        seeds[:-k] = mix(seeds[:-k] * _STEP + words[k:])
    found = []
    widest = (end - begin) // LEAST_PERIODS
    lo = 0
    while lo < len(begin):  # as many parts at a time as have a few million periods to try
        hi = max(lo + 1, int(np.searchsorted(np.cumsum(widest[lo:]), 1 << 22)) + lo)
        part = np.repeat(np.arange(lo, hi), widest[lo:hi])
        period = np.arange(len(part)) - np.repeat(np.cumsum(widest[lo:hi]) - widest[lo:hi], widest[lo:hi]) + 1
        lo = hi
        s, b, e = begin[part], boundary[part], end[part]
        for after in (True, False):  # a period on from the boundary, or a period back
            a, c = (b, b + period) if after else (b - period, b)
            shown = np.flatnonzero(c + _SEED <= e if after else a - _SEED >= s)
            shift = 0 if after else _SEED
            shown = shown[seeds[a[shown] - shift] == seeds[c[shown] - shift]]
            a, c, p, q = a[shown], c[shown], part[shown], period[shown]
            run_end = c + equal.ahead(a, c, end[p] - c)
            run_begin = a - equal.ahead(a, c, a - begin[p], back=True)
            long = run_end - run_begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
            found.append((p[long], run_begin[long], run_end[long], q[long]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def _maximal(begin: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs that no longer one of their period holds, by begin and period; a multiple of a period is none."""
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    first = np.concatenate([[True], (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])])[: len(begin)]
    begin, end, period = begin[first], end[first], period[first]
    order = np.lexsort((-end, begin, period))
    begin, end, period = begin[order], end[order], period[order]
    if len(begin):
        group = np.cumsum(np.concatenate([[0], period[1:] != period[:-1]])) * (end.max() + 1)
        reached = np.concatenate([[-1], np.maximum.accumulate(end + group)[:-1]])
        kept = end + group > reached
        begin, end, period = begin[kept], end[kept], period[kept]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def find_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, begin, end and period of every run, in order, and where each text's words begin.

    ``begin`` and ``end`` count the words of all texts.
    """
    words, rows = word_hashes(texts, fold=False)
    sizes = np.diff(rows)
    own = mix(words ^ mix(np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) + _STEP))
    symbol, begin, boundary, end, left = grammar(own, rows)
    _, first, name = np.unique(symbol, return_index=True, return_inverse=True)
    tops = halves(left, rows)
    parts = [np.concatenate([x[first], y]) for x, y in zip((begin, boundary, end), tops)]
    part, run_begin, run_end, period = crossing_runs(own, _Equal(own), *parts) if len(parts[0]) else (np.empty(0, np.int64),) * 4
    # Each symbol's runs, at all places where it occurs.
    order = np.argsort(name, kind="stable")
    bounds = np.searchsorted(name[order], np.arange(len(first) + 1))
    inner = part < len(first)
    which = part[inner]
    copies = bounds[which + 1] - bounds[which]
    source = np.repeat(np.arange(len(which)), copies)
    place = order[np.arange(len(source)) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(bounds[which], copies)]
    shift = begin[place] - begin[first][which][source]
    moved = [np.concatenate([x[~inner], x[inner][source] + by])
             for x, by in ((run_begin, shift), (run_end, shift), (period, 0))]
    run_begin, run_end, period = _maximal(*moved)
    return np.searchsorted(rows, run_begin, "right") - 1, run_begin, run_end, period, rows


def _collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text without those after the first period of a run, joined by single spaces."""
    words = (text or "").encode().split()  # at ASCII white space only
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period: start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def repeated_runs(df: DataFrame, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """``keep``, ``runs`` and ``collapsed`` for each whole text.

    ``runs`` lists ``start, length, period`` in words: every stretch of ``LEAST_WORDS`` words or more that
    repeats with its smallest period ``LEAST_PERIODS`` times or more and can't be extended. ``collapsed`` is the text with just the first
    period of each run, its words joined by single spaces. Null, empty and blank texts have no
    runs and collapse to nothing. Words compare exactly.
    """
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def compute(texts: pa.Array):
        row, begin, end, period, rows = find_runs(texts)
        cuts = np.searchsorted(row, np.arange(len(texts) + 1))
        spans = pa.StructArray.from_arrays([pa.array(begin - rows[row]), pa.array(end - begin), pa.array(period)], fields=list(span))
        listed = list(zip((begin - rows[row]).tolist(), (end - begin).tolist(), period.tolist()))
        return (pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans),
                pa.array([_collapsed(t, listed[a:b]) for t, a, b in zip(texts.to_pylist(), cuts[:-1], cuts[1:])], pa.string()))

    return add_columns(df, text, "runs array<struct<start: long, length: long, period: long>>, collapsed string", compute, keep)
