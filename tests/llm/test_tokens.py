"""Token ids against the tokenizer libraries, and exact round trips through files and sequences."""

import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from spindle.llm import byte_bpe, packing, token_files, word_tokens
from spindle.llm.word_tokens import END_ID, share_tokenizer

from .rows import documents, odd_texts

FOLDER = os.environ["TOKENIZER_DIR"]


def word_ids():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for t in odd_texts()]


@pytest.fixture()
def tokenizer(spark):
    return share_tokenizer(spark, os.path.join(FOLDER, "word_bpe_49k.json"))


def test_byte_pairs_equal_the_library(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    ranks = byte_bpe.share_ranks(spark, path)
    encoded = byte_bpe.encode_texts(documents(spark), ranks)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded))
           for r in byte_bpe.decode_ids(encoded, ranks, keep=("doc_id", "ids")).collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(odd_texts())}


def test_every_key_has_a_slot_of_its_own():
    for n in (1, 2, 7, 1000):
        keys = [str(k).encode() for k in range(n)]
        hashed = byte_bpe.PerfectHash(keys)
        assert sorted(map(hashed.slot, keys)) == list(range(n)) == sorted(hashed.slots.tolist())


def test_words_by_themselves_give_the_ids_of_whole_texts(monkeypatch):
    # Made-up mixtures of marks, contractions, combining characters, odd capitals and special tokens.
    parts = list("abZ09 .,;:!?'\n\t_-(<>|²½ΣσİıÅéÉ中\u0338\u0323\u0307\u037e\x1c\u3000") + \
        ["'s", "'LL", "A\u030a", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "The", "...", "e.g.", "\u1112\u1161"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    monkeypatch.setattr(word_tokens, "REMEMBERED", 1000)
    monkeypatch.setattr(word_tokens, "TEXTS_AT_ONCE", 5000)
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = word_tokens.WordEncoder(f.read())
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == [e.ids for e in want]


def test_latin_words_skip_steps_that_leave_them_as_they_are():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = word_tokens.WordEncoder(f.read())
    words = [f"th{c}er{c}" for c in map(chr, range(0x61, 0x250)) if c.isalpha() and not c.isupper() and not c.istitle() and c not in "ªµº"]
    want = [e.ids for e in encoder.tokenizer.encode_batch(words, add_special_tokens=False)]
    encoder.tokenizer = None  # the model alone is enough
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(words))] == want


def test_known_words_take_little_memory():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = word_tokens.WordEncoder(f.read())
    words = ["".join(w) for w in itertools.islice(itertools.product("aeioklmnrst", repeat=5), 100_000)]
    text = pa.array([" ".join(words)])
    tracemalloc.start()
    try:
        arrow = pa.total_allocated_bytes()
        encoder.encode(text)
        taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert len(encoder.words) == len(words)
    assert taken < 100 * len(words)  # bytes


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_bits_round_trip(bits):
    ids = np.array([random.Random(bits).randrange(1 << bits) for _ in range(1003)], "<u4")
    assert (token_files.unpack(token_files.pack(ids, bits), len(ids), bits) == ids).all()


def test_token_files_give_every_document_back(spark, tmp_dir, tokenizer):
    manifest = token_files.write_token_files(documents(spark).repartition(3), tmp_dir + "/files", tokenizer, file_ids=500)
    assert manifest.count() > 3
    got = sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(manifest).collect())
    at, want = 0, []
    for i, ids in enumerate(word_ids()):
        want.append((i, at, ids))
        at += len(ids)
    assert got == want
    file = token_files.TokenFile(manifest.orderBy("first_id").first().path)
    assert file.read(3, 9).tolist() == sum(word_ids(), [])[3:9]


def test_documents_without_an_id_come_first(spark, tmp_dir, tokenizer):
    rows = spark.createDataFrame([(2, "b"), (None, "a"), (2, "c"), (None, None)], "doc_id long, text string")
    got = token_files.read_token_files(token_files.write_token_files(rows, tmp_dir + "/ids", tokenizer)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 2, 2]


def test_packed_sequences_hold_every_token_once(spark, tokenizer):
    rows = packing.pack_documents(documents(spark), tokenizer, length=256).collect()
    ids, sequences = word_ids(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start: r.start + r.length]
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids))
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(sum(n for _, n in p) < 256 for p in sequences.values()) <= 1


def test_the_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark, tmp_dir, tokenizer):
    none = documents(spark).limit(0)
    assert packing.pack_documents(none, tokenizer).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, tmp_dir + "/none", tokenizer)).count() == 0
