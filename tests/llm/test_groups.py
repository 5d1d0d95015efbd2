"""Similar documents, lines, vectors and fingerprints against brute force."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from spindle.llm import jaccard, vectors
from spindle.operators.components import connected_components
from spindle.llm.fingerprints import add_fingerprint, fingerprints, near_fingerprints
from spindle.llm.jaccard import similar_groups
from spindle.llm.lines import remove_boilerplate
from spindle.llm.vectors import link_vectors
from spindle.llm.words import mix, ngram_hashes

from .rows import documents, odd_texts, text


def components(nodes, linked):
    group = {i: i for i in nodes}
    for _ in nodes:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def ngrams(value, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (value or "").encode()))
    return {tuple(words[k: k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, n, percent):
    rng, texts = random.Random(4), odd_texts()
    for family in range(4):  # copies with more and more changed words, so that links form chains
        words = text(100 + family, 80).split(" ")
        for _ in range(12):
            words = [*words]
            words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
            texts.append(" ".join(words))
    sets = [ngrams(t, n) for t in texts]
    linked = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = components(range(len(texts)), linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts), n, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)} and len(linked) > 20


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert similar_groups(none).count() == remove_boilerplate(none).count() == add_fingerprint(none).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_no_pair_is_verified_twice(spark, monkeypatch):
    verified, plain = [], jaccard._verified
    monkeypatch.setattr(jaccard, "_verified", lambda pairs, *rest: verified.extend(map(tuple, pairs.collect())) or plain(pairs, *rest))
    rng = random.Random(9)
    base = text(7, 60).split(" ")
    texts = [" ".join(rng.choice(["x", "y", w]) if rng.random() < 0.06 else w for w in base) for _ in range(60)]
    similar_groups(documents(spark, texts)).collect()
    assert len(verified) == len(set(verified)) > 10


def test_boilerplate_equals_brute_force(spark):
    rng = random.Random(12)
    rows = [(i, "\n".join(rng.choice(["a", " b", "c\t", "d", "", "e" * 9]) + rng.choice(["", "", str(rng.randrange(9))])
                          for _ in range(rng.randrange(7))) if i % 9 else None, f"site{rng.randrange(9)}") for i in range(150)]
    places = {}
    for i, value, site in rows:
        for k, line in enumerate((value or "").split("\n")):
            if line.strip(" \t\r"):
                places.setdefault(line.strip(" \t\r"), []).append((i, k, site, value))
    common = {line for line, at in places.items() if min(len({p[2] for p in at}), len({p[3] for p in at})) >= 5}
    gone = {p[:2] for line in common for p in places[line] if p[:2] != min(q[:2] for q in places[line])}
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_boilerplate(df, min_sites=5).collect()}
    assert got == {i: (value and "\n".join(line for k, line in enumerate(value.split("\n")) if (i, k) not in gone),
                       sum(g[0] == i for g in gone)) for i, value, _ in rows}
    assert common and len(common) < len(places)


def test_fingerprint_bits_are_the_votes_of_all_terms():
    value = text(5, 90) + " " + text(5, 30)
    terms, _ = ngram_hashes(pa.array([value]), 5)
    votes = [0] * 256
    for term in terms:
        for lane in range(4):
            salt = np.uint64((lane + 1) * 0xA24BAED4963EE407 % 2**64)
            for byte, bits in enumerate(int(mix(np.array([term ^ salt]))[0]).to_bytes(8, "little")):
                for k in range(8):
                    votes[64 * lane + 8 * byte + k] += 1 if bits >> 7 - k & 1 else -1
    want = "".join("1" if v >= 0 else "0" for v in votes)
    assert fingerprints(pa.array([value])) == [f"{int(want, 2):064x}"]


def test_lines_of_many_sites_stay_once(spark):
    # Line "shared" is on three sites; documents 4 and 5 are copies and count once.
    texts = ["shared\na", "b\n shared ", "shared\nshared\nc", None, "copy\nd", "copy\nd", "", "\n"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_boilerplate(documents(spark, texts), min_sites=3).collect()}
    assert got == {0: ("shared\na", 0), 1: ("b", 1), 2: ("c", 2), 3: (None, 0), 4: ("copy\nd", 0), 5: ("copy\nd", 0),
                   6: ("", 0), 7: ("\n", 0)}


@pytest.mark.parametrize("sites", [3, 40])  # counted exactly, and by sketches alone
def test_a_site_with_copies_of_every_text_hides_no_other_site(spark, sites):
    texts = [(f"shared\n{k}", site) for k in range(sites) for site in ("a", f"site{k}")]
    texts += [("one text", f"site{k}") for k in range(sites)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in remove_boilerplate(rows, min_sites=3).collect()}
    assert got == {i: t if i == 0 else t.removeprefix("shared\n") for i, (t, _) in enumerate(texts)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 16))
    near = np.repeat(base[:20], 10, axis=0) + rng.normal(size=(200, 16)) * 0.25
    vectors = [*base.tolist(), *near.tolist(), None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e300] * 16, [1.0]]
    usable = np.concatenate([base, near, np.ones((1, 16))])
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    ids = [*range(500), 505]
    cosines = usable @ usable.T
    linked = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(cosines >= 0.9, 1)))]
    group = components(range(len(vectors)), linked)
    counts = {i: sum(i in pair for pair in linked) for i in range(len(vectors))}
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(df, shards=2).collect()}
    assert got == {i: (counts[i], group[i], group[i] == i) for i in range(len(vectors))} and len(linked) > 100


def test_equal_vectors_are_searched_once(spark, monkeypatch):
    built = []
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 5)
    monkeypatch.setattr(vectors, "connected_components", lambda links: built.append(links.select("a").distinct().count())
                        or connected_components(links))
    corners = np.eye(60).tolist()
    rows = [(i, corners[0] if i < 3000 else corners[i - 3000]) for i in range(3060)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(df).collect()}
    assert built == [60]
    assert got == {i: (3000, 0, i == 0) if i <= 3000 else (0, i, True) for i in range(3060)}


def test_vectors_that_no_link_reaches_are_found(monkeypatch):
    monkeypatch.setattr(vectors.Graph, "_choose", lambda *_: None)  # a graph without links
    exact = vectors.unit(np.repeat(np.random.default_rng(3).normal(size=(100, 16)), 2, axis=0))
    graph = vectors.Graph.build(np.arange(200), np.ones(200, np.int64), exact, 0.9)
    q, v = graph.links_of(exact, 0.9)
    assert set(zip(q.tolist(), graph.ids[v].tolist())) == set(zip(*(x.tolist() for x in np.nonzero(exact @ exact.T >= 0.9))))


def test_block_tables_find_all_near_fingerprints(spark):
    rng = random.Random(8)
    values = {rng.getrandbits(256) for _ in range(40)}
    for v in list(values):
        for _ in range(3):
            values.add(v ^ sum(1 << b for b in rng.sample(range(256), rng.randint(1, 9))))
    hexed = [f"{v:064x}" for v in values]
    df = spark.createDataFrame([(h,) for h in [*hexed, hexed[0], None]], "fingerprint string")
    got = sorted((r.a, r.b, r.distance) for r in near_fingerprints(df, 6).collect())
    want = sorted((*sorted((a, b)), d) for a, b in itertools.combinations(hexed, 2)
                  if (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= 6)
    assert got == want and len(got) > 40


def test_equal_texts_have_equal_fingerprints(spark):
    found = {r.doc_id: r.fingerprint for r in add_fingerprint(documents(spark)).collect()}
    assert found[5] == found[6] == found[8] and found[0] == found[1] == found[2] and found[5] != found[9]
