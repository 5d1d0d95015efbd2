"""Periodic runs against a search through every period of every text."""

import random

import numpy as np
import pyarrow as pa

from spindle.llm.repeats import LEAST_PERIODS, LEAST_WORDS, find_runs, repeated_runs

from .rows import documents, odd_texts, text


def brute_force(value):
    words, out = np.array([*(value or "").encode().split()], bytes), {}
    for q in range(1, len(words) // LEAST_PERIODS + 1):
        equal = np.concatenate([[False], words[:-q] == words[q:], [False]])
        starts, ends = np.flatnonzero(equal[1:] & ~equal[:-1]), np.flatnonzero(equal[:-1] & ~equal[1:])
        for i, n in zip(starts.tolist(), (ends - starts + q).tolist()):
            if n >= max(LEAST_WORDS, LEAST_PERIODS * q):
                out.setdefault((i, n), q)  # periods ascend, so the smallest stays
    return sorted((i, n, q) for (i, n), q in out.items())


def samples():
    rng = random.Random(3)
    texts = odd_texts() + ["a " * 23, "a " * 24, "A a " * 40, "a b " * 12 + "a", " ".join("ab"[bin(k).count("1") % 2] for k in range(2048))]
    fib = ["a", "a b"]
    while len(fib[-1]) < 3000:
        fib.append(f"{fib[-1]} {fib[-2]}")
    texts.append(fib[-1])
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(1, 14))]
            words += (unit * rng.randrange(1, 12))[: rng.randrange(1, 150)]
            if rng.random() < 0.3:  # a run of runs
                words = words * rng.randrange(1, 5)
        texts.append(" ".join(words))
    return texts


def test_runs_equal_brute_force():
    texts = samples()
    for part in (texts, [texts[-1]], ["", None]):
        row, begin, end, period, rows = find_runs(pa.array(part, pa.string()))
        got = [[] for _ in part]
        for r, a, b, q in zip(row, begin, end, period):
            got[r].append((a - rows[r], b - a, q))
        assert got == [brute_force(t) for t in part]
    assert len(find_runs(pa.array(texts))[0]) > 300


def test_collapsed_texts_keep_one_period(spark):
    texts = odd_texts() + ["x  " + "a b c " * 9 + "y", "one\ttwo\nthree"]
    got = {r.doc_id: r for r in repeated_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert got[len(texts) - 2].collapsed == "x a b c y" and got[len(texts) - 1].collapsed == "one two three"
    assert [tuple(r) for r in got[len(texts) - 2].runs] == [(1, 27, 3)]
    assert got[0].collapsed == "" and got[0].runs == []
    assert repeated_runs(documents(spark).limit(0)).count() == 0


def test_a_very_long_text_of_one_word():
    _, begin, end, period, _ = find_runs(pa.array(["a " * 300_000 + text(1, 1000)]))
    assert (begin[0], end[0], period[0]) == (0, 300_000, 1) and np.all(end[1:] - begin[1:] < 1000)
