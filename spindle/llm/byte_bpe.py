"""Byte-level BPE: encode texts to token ids by a rank file, and decode ids to bytes.

A pre-token that is itself in the vocabulary is resolved by a minimal perfect hash. Any
other is merged by a heap over its linked bytes, lowest rank first. Ids travel as packed
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import add_columns, documents

#: The split pattern that belongs to the rank files, with white space as Unicode defines it.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 800_000
_MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PerfectHash:
    """Maps each of n byte strings to a slot of its own among n slots.

    Keys fall into buckets by their hash. Each bucket, largest first, gets a seed under which
    its keys land on free slots; buckets of one key name their slot outright.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.buckets = max(1, self.n // 3)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
        seeds = np.zeros(self.buckets, np.int64)
        taken = np.zeros(self.n, bool)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=self.buckets)
        ends = np.cumsum(sizes)
        slots = np.empty(self.n, np.int64)
        tried = np.arange(1, 513, dtype=np.uint64)[:, None]
        for b in np.argsort(-sizes, kind="stable"):
            if sizes[b] < 2:
                break
            members = order[ends[b] - sizes[b]: ends[b]]
            base = 0
            while True:
                at = self._slots(hashes[members][None, :], tried + np.uint64(base))
                fits = ~taken[at].any(axis=1)
                if sizes[b] > 1:
                    fits &= (np.diff(np.sort(at, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    row = int(np.argmax(fits))
                    seeds[b] = base + row + 1
                    taken[at[row]] = True
                    slots[members] = at[row]
                    break
                base += len(tried)
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~taken)
        seeds[single] = -free[: len(single)] - 1
        slots[order[ends[single] - 1]] = free[: len(single)]
        self.seeds = seeds.tolist()
        self.slots = slots

    def _slots(self, hashes, seeds):
        x = hashes ^ (seeds * np.uint64(0x9E3779B97F4A7C15))
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x >> np.uint64(32)) % np.uint64(self.n)).astype(np.int64)

    def slot(self, key: bytes) -> int:
        """The slot of a key; for any other string, the slot of some key."""
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.buckets]
        if seed < 0:
            return -seed - 1
        x = h ^ (seed * 0x9E3779B97F4A7C15 & _MASK)
        x = (x ^ (x >> 32)) * 0xD6E8FEB86659FD93 & _MASK
        return (x >> 32) % self.n


class _Memory(dict):
    """Remembers a function's results, for a bounded number of arguments."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class _Irregular(Exception):
    """White space at the end of a piece, so that pieces can't be split one by one."""


class BytePairEncoder:
    """Encodes texts by a vocabulary's ranks and the perfect hash over its tokens."""

    def __init__(self, ranks: dict[bytes, int], hashed: PerfectHash | None = None, pattern: str = PATTERN):
        self.ranks = ranks
        keys = list(ranks)
        self.hash = hashed or PerfectHash(keys)
        self.tokens: list[bytes] = [b""] * len(keys)
        for key, slot in zip(keys, self.hash.slots.tolist()):
            self.tokens[slot] = key
        self.packed = [ranks[k].to_bytes(4, "little") for k in self.tokens]
        self.split = regex.compile(pattern).findall
        self.words = _Memory(self._word)
        self.pieces = _Memory(self._piece)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one pre-token: the adjacent pair of lowest rank joins first, the leftmost of equals."""
        rank_of, n = self.ranks.get, len(word)
        bits = (n + 1).bit_length()
        low, pop, push = (1 << bits) - 1, heapq.heappop, heapq.heappush
        after = list(range(1, n + 1))  # where the part that begins here ends; 0 once it is merged away
        before = list(range(-1, n - 1))
        # One integer holds a pair's rank, start and end, in that order of weight.
        heap = [((rank << bits | i) << bits) | i + 2 for i in range(n - 1)
                if (rank := rank_of(word[i: i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            i, end = entry >> bits & low, entry & low
            middle = after[i]
            if not middle or middle >= end or after[middle] != end:
                continue  # one of the two parts has changed since
            after[i], after[middle] = end, 0
            if end < n:
                before[end] = i
                if (rank := rank_of(word[i: after[end]])) is not None:
                    push(heap, ((rank << bits | i) << bits) | after[end])
            if i:
                left = before[i]
                if (rank := rank_of(word[left: end])) is not None:
                    push(heap, ((rank << bits | left) << bits) | end)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[word[i: after[i]]])
            i = after[i]
        return out

    def _word(self, word: str) -> bytes:
        raw = word.encode()
        slot = self.hash.slot(raw)
        if self.tokens[slot] == raw:
            return self.packed[slot]
        ids = self.merge(raw)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def _piece(self, piece: str) -> bytes:
        if piece.isalpha():
            return self._word(" " + piece)
        if not piece or piece[-1].isspace():
            raise _Irregular
        body = piece.rstrip(".,")
        if body.isalpha():
            return self.pieces[body] + self.words[piece[len(body):]]
        return self._whole(" " + piece)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text.

        No match of the pattern holds a space after a character that isn't white space, so
        the text can be cut before each such space and every piece looked up by itself.
        """
        first, *rest = text.split(" ")
        if not rest or first and first[-1].isspace():
            return self._whole(text)
        try:
            return self._whole(first) + b"".join(map(self.pieces.__getitem__, rest))
        except _Irregular:
            return self._whole(text)


class BytePairDecoder:
    """Spells ids out by copying slices of one buffer that holds all tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        spelled = [b""] * (max(ranks.values(), default=-1) + 1)
        for key, rank in ranks.items():
            spelled[rank] = key
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(x) for x in spelled], np.int32)
        self.starts = (np.cumsum(self.lengths) - self.lengths).astype(np.int32)

    def decode(self, ids: bytes) -> bytes:
        ids = np.frombuffer(ids, "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.letters[shift + np.arange(len(shift))].tobytes()


_built: dict[tuple, object] = {}


def _worker_copy(kind, shared):
    """The encoder or decoder of a shared vocabulary, built once in each worker."""
    key = (kind, shared.value["key"])
    if key not in _built:
        _built.clear()
        value = shared.value
        _built[key] = kind(value["ranks"], value["hash"]) if kind is BytePairEncoder else kind(value["ranks"])
    return _built[key]


def share_ranks(spark: SparkSession, path: str):
    """Send a rank file to the executors; its size is that of the vocabulary, whatever the corpus."""
    ranks = read_ranks(path)
    key = xxhash.xxh3_64_intdigest(b"".join(ranks))
    return spark.sparkContext.broadcast({"ranks": ranks, "hash": PerfectHash(list(ranks)), "key": key})


def encode_texts(df: DataFrame, ranks, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """``keep`` and ``ids``: the packed token ids of each whole text; a null or empty text has none."""
    return add_columns(df, text, "ids binary",
                       lambda texts: [pa.array([_worker_copy(BytePairEncoder, ranks).encode(t or "") for t in texts.to_pylist()],
                                               pa.binary())], keep)


def decode_ids(df: DataFrame, ranks, ids: str = "ids", keep=("doc_id",)) -> DataFrame:
    """``keep`` and ``decoded``: the bytes that packed ids stand for; null ids give no bytes."""
    return add_columns(df, ids, "decoded binary",
                       lambda rows: [pa.array([_worker_copy(BytePairDecoder, ranks).decode(r or b"") for r in rows.to_pylist()],
                                              pa.binary())], keep)


def encoding_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both.

    Columns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. The last equals the digest of the
    text's own bytes wherever the round trip is exact.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = share_ranks(spark, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(documents(spark, tables_dir), ranks)
    return decode_ids(encoded, ranks, keep=("doc_id", "ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
