"""Phrases against a brute-force count of every run of words."""

import random
import re
from collections import Counter, defaultdict

from spindle.llm.phrases import collocations

from .rows import documents, odd_texts


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def brute_force(rows, least, kept):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i: i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i: i + k]] = max(inside[p[i: i + k]], a)
        rows = []
        for p, a in found.items():
            score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                 for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:kept], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    shared = "The quick  brown fox\tjumps over the lazy dog and runs away"
    texts = odd_texts() + [shared] * 5 + ["", None, "a a a a a a a a", "É é É é É é É é, ß\x0bß\x0cß", "a\x00b a\x00b a\x00b a\x00b"]
    texts += [" ".join(rng.choice(["red", "Green", "blue.", "ivy\n", "oak"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    rows = [(t, rng.choice(["en", "de", None])) for t in texts]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, text string, lang string").repartition(5)
    for least, kept in ((4, 2000), (6, 7)):
        got = sorted(map(tuple, collocations(df, least=least, kept=kept).collect()))
        assert got == brute_force(rows, least, kept) and len(got) >= 3 * min(kept, 20)


def test_no_texts_have_no_phrases(spark):
    assert collocations(documents(spark).limit(0)).count() == 0
    assert collocations(documents(spark, [None, "", "one"]), least=1).count() == 0
