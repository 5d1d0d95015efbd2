"""SimHash fingerprints of texts, and a search for all pairs within a Hamming radius.

Every run of five words is a term. Its hash votes for or against each bit of the
fingerprint, once for each time that it occurs, so a term weighs as much as its frequency.
The share of bits on which two fingerprints agree tells the angle between the texts' term
vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import add_columns
from .words import mix, ngram_hashes

TERM_WORDS = 5
BITS = 256
_TERMS_AT_ONCE = 1 << 16
#: For each byte value, +1 or -1 for each of its bits.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text in hexadecimal; a null, empty or blank text has all bits set."""
    terms, rows = ngram_hashes(texts, TERM_WORDS)
    votes = np.zeros((len(texts), BITS // 8, 256), np.float32)
    lanes = (np.arange(BITS // 8) * 256)[None, :]
    salts = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
    for i, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
        for at in range(a, b, _TERMS_AT_ONCE):
            hashes = mix(terms[at: min(b, at + _TERMS_AT_ONCE), None] ^ salts)
            values = hashes.view(np.uint8).reshape(len(hashes), -1) + lanes
            votes[i] += np.bincount(values.ravel(), minlength=BITS // 8 * 256).reshape(-1, 256)
    bits = (votes @ _SIGNS).reshape(len(texts), BITS) >= 0
    return [row.tobytes().hex() for row in np.packbits(bits, axis=1)]


def add_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint", keep=("doc_id",)) -> DataFrame:
    """``keep`` and the fingerprint of each whole text. Equal texts have equal fingerprints."""

    def compute(texts: pa.Array):
        parts = [fingerprints(texts.slice(at, 100)) for at in range(0, len(texts), 100)]
        return [pa.array([x for part in parts for x in part], pa.string())]

    return add_columns(df, text, f"`{name}` string", compute, keep)


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints in hexadecimal."""
    words = [F.bit_count(F.conv(F.substring(a, at, 8), 16, 10).cast("long").bitwiseXOR(
        F.conv(F.substring(b, at, 8), 16, 10).cast("long"))) for at in range(1, BITS // 4, 8)]
    return sum(words[1:], words[0])


def likeness(a: Column, b: Column) -> Column:
    """Cosine, 0 at least, of the angle that two fingerprints' distance stands for; 1 if they are equal."""
    return F.greatest(F.lit(0.0), F.cos(F.pi() * differing_bits(a, b) / BITS))


def near_fingerprints(df: DataFrame, radius: int, fingerprint: str = "fingerprint") -> DataFrame:
    """All pairs of different fingerprints that differ in ``radius`` bits or fewer.

    The bits are cut into ``radius + 1`` blocks. Two such fingerprints agree in at least one
    whole block, so each block in turn is a table's key; a pair that meets in several tables is
    taken from the first. Returns ``a, b, distance`` with ``a < b``. Rows with equal
    fingerprints form one class and are compared once, however many they are.
    """
    cuts = np.linspace(0, BITS // 4, radius + 2).astype(int)  # in hexadecimal digits
    if len(set(cuts)) < radius + 2:
        raise ValueError(f"a radius of {radius} leaves no whole digit for a block")
    distinct = df.select(F.col(fingerprint).alias("f")).where("f is not null").distinct()
    blocks = F.array(*[F.substring("f", int(lo) + 1, int(hi - lo)) for lo, hi in zip(cuts, cuts[1:])])
    keyed = distinct.select("f", F.posexplode(blocks).alias("block", "value"))
    a, b = keyed.alias("a"), keyed.alias("b")
    agree_before = F.lit(False)
    for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        same = F.substring("a.f", int(lo) + 1, int(hi - lo)) == F.substring("b.f", int(lo) + 1, int(hi - lo))
        agree_before = agree_before | ((F.col("a.block") > k) & same)
    distance = differing_bits(F.col("a.f"), F.col("b.f"))
    return a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.value") == F.col("b.value"))
                  & (F.col("a.f") < F.col("b.f")) & (distance <= radius) & ~agree_before) \
        .select(F.col("a.f").alias("a"), F.col("b.f").alias("b"), distance.alias("distance"))
