"""Secret scans against plain patterns and entropies computed anew for each window.

All credentials here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from spindle.llm import secrets
from spindle.llm.secrets import WINDOW, find_secrets, random_windows, scan_secrets

from .rows import documents, odd_texts

RANDOM = "q7Rz0KfY2mWx9LbT4vNc8HsD"


def plain(text):
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w)
                    for w in ("password", "passwd", "secret", "token", "api_?key"))
    forms = [("assign", rf"({word})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16),
             ("hex", "[0-9a-f]+", 0, 32)]
    return sorted((m.start(), k, m.end()) for k, (_, form, group, least) in enumerate(forms)
                  for m in re.finditer(form, text or "") if len(m[group]) >= least)


def texts():
    rng = random.Random(1)
    parts = ["token", "toKen", "ſecret", "API_KEY", "apikey", "passwd'", "=", ": ", " ", "\"", "é", "日本", "AKIA", "AKIAABCDEFGHIJKL", "x",
             "0f" * 16, "ab12", "\n", ".", "hunter2hunter2", "Z9", RANDOM]
    return odd_texts() + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]


def test_known_forms_equal_plain_patterns():
    found = find_secrets(pa.array(texts()))
    assert [[s for s in spans if s[1] < 3] for spans in found] == [plain(t) for t in texts()]


@pytest.mark.parametrize("alphabet", ["ab", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"])
def test_sliding_entropy_equals_that_of_each_window(alphabet):
    rng = random.Random(5)
    for _ in range(50):
        string = "".join(rng.choice(alphabet) for _ in range(rng.randrange(90)))
        good = set()
        for i in range(len(string) - WINDOW + 1):
            shares = [n / WINDOW for n in Counter(string[i: i + WINDOW]).values()]
            if -sum(p * math.log2(p) for p in shares) >= 3.3:
                good.add(i)
        want = [(i, next(j for j in range(i, 200) if j + 1 not in good) + WINDOW) for i in sorted(good) if i - 1 not in good]
        assert list(random_windows(string.encode(), 3.3)) == want


def test_random_strings_are_found_and_harmless_ones_passed_over():
    harmless = ["x" * 5000, "internationalization", "2026-11-02T10:00:00", "some_long_identifier_name", "docs/guide/install/first-steps",
                "123e4567-e89b-12d3-a456-426614174000", "EXAMPLE" + RANDOM, "4785380592391139000011112222"]
    rows = ["é " + RANDOM + " é", *harmless, f"token={RANDOM}"]
    found = find_secrets(pa.array(rows))
    assert found[0] == [(2, secrets.KINDS.index("random_text"), 2 + len(RANDOM))]
    assert not any(found[1:-1]) and [s[1] for s in found[-1]] == [0]


def test_scan_keeps_every_row(spark):
    got = {r.doc_id: r.secrets for r in scan_secrets(documents(spark)).collect()}
    assert got.keys() == set(range(len(odd_texts()))) and got[0] == []
    assert scan_secrets(documents(spark).limit(0)).count() == 0
