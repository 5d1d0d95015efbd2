"""Secrets in texts: credentials by their form, and strings too random to be words.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Other secrets
have no form, but their characters are spread evenly. Over each long string without a gap a
window slides, whose Shannon entropy is kept up to date from the counts of the character that
enters and the one that leaves. Each class of characters has a threshold of its own, since
sixteen digits can't be spread as widely as sixty-four. Strings of a known harmless form are passed over.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import add_columns, documents
from .words import text_bytes, word_spans

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "random_hex", "random_text")
_PATTERNS = (
    (re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 1, 8),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
)

#: What a text must hold, in lower case, for the first pattern to be worth trying.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

WINDOW = 20  # characters
#: For each class: its characters, and the least entropy in bits of a window that is a secret's.
#: Twenty random characters have 3.3 bits on average if hexadecimal, and 4.1 if any of the text class.
CLASSES = {
    "random_hex": ("0123456789abcdefABCDEF", 3.0),
    "random_text": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.8),
}
#: Forms of long strings that are no secrets: words and names of letters, numbers, paths and
#: identifiers made of words, UUIDs, dates with times, and the placeholders of manuals.
ALLOWED = re.compile(
    r"[A-Za-z]+|[0-9_+/=-]+|(?:[A-Za-z]{2,}[0-9]{0,4}[-_/=+]+)*[A-Za-z]{2,}[0-9]{0,4}[-_/=+]*"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|\d{4}-\d\d-\d\dT[0-9A-Z+-]+"
    r"|.*(?:example|sample|placeholder|changeme|your[-_]|xxxx|1234567890).*", re.I | re.A)

_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def _members(characters: str) -> np.ndarray:
    outside = np.ones(256, bool)
    outside[list(characters.encode())] = False
    return outside


_OUTSIDE = {kind: _members(characters) for kind, (characters, _) in CLASSES.items()}


def random_windows(string: bytes, least: float) -> Iterator[tuple[int, int]]:
    """Stretches of a string whose every window of ``WINDOW`` characters has ``least`` bits of entropy or more."""
    counts = [0] * 256
    total, start = 0.0, -1
    limit = WINDOW * (math.log2(WINDOW) - least) + 1e-9  # of the sum over characters of count * log2(count)
    for end, entering in enumerate(string, 1):
        n = counts[entering]
        counts[entering] = n + 1
        total += _TERMS[n + 1] - _TERMS[n] if n < WINDOW else 0
        if end < WINDOW:
            continue
        if total <= limit:
            start = end - WINDOW if start < 0 else start
        elif start >= 0:
            yield start, end - 1
            start = -1
        leaving = string[end - WINDOW]
        n = counts[leaving]
        counts[leaving] = n - 1
        total -= _TERMS[n] - _TERMS[n - 1]
    if start >= 0:
        yield start, len(string)


def _formed(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each secret of a known form."""
    low = text.lower()
    named = any(name in low for name in _NAMES)
    return [(m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(_PATTERNS) if kind or named
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def find_secrets(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
    """For each text the start, kind (its place in ``KINDS``) and end of each secret, in code points.

    Spans are in order. Random strings that a span of an earlier kind covers aren't listed again.
    """
    found = [_formed(t) if t else [] for t in texts.to_pylist()]
    data, bounds = text_bytes(texts)
    for kind, (_, least) in CLASSES.items():
        first, last = word_spans(data, bounds, _OUTSIDE[kind])
        for k in np.flatnonzero(last - first >= WINDOW).tolist():
            a, b = int(first[k]), int(last[k])
            string = data[a:b].tobytes()
            if ALLOWED.fullmatch(string.decode()):
                continue
            row = int(np.searchsorted(bounds, a, "right")) - 1
            before = None
            for lo, hi in random_windows(string, least):
                if before is None:  # code points before the string: bytes that don't continue one
                    before = int(np.count_nonzero(data[bounds[row]: a] & 0xC0 != 0x80))
                if not any(x <= before + lo and before + hi <= y for x, _, y in found[row]):
                    found[row].append((before + lo, KINDS.index(kind), before + hi))
    return [sorted(spans) for spans in found]


def scan_secrets(df: DataFrame, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """``keep`` and ``secrets``, an array of ``kind, start, end`` in code points, for each whole text.

    A null or empty text has an empty array. Repeated rows are each scanned.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def compute(texts: pa.Array):
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in find_secrets(texts)],
                         pa.list_(span))]

    return add_columns(df, text, "secrets array<struct<kind: string, start: long, end: long>>", compute, keep)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each form, and where all of them lie.

    Columns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. A span reads
    ``kind:start:end``; ``base_sha256`` is the checksum of those of a known form.
    """
    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    formed = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return scan_secrets(documents(spark, tables_dir)).select(
        "doc_id", *[number(kind) for kind in KINDS[:3]], F.sha2(listed(formed), 256).alias("base_sha256"),
        listed("secrets").alias("spans"))
