"""Language identification by error-correcting output codes.

Each language has a codeword. Binary linear classifiers over hashed byte n-grams predict one
bit each, and a text gets the language whose codeword lies nearest, every bit weighted by
the loss of its classifier's margin. A text whose two nearest codewords are almost equally
far is flagged as ambiguous.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from .columns import add_columns, documents
from .words import text_bytes

BUCKETS = 1 << 13  # that byte n-grams are hashed to
GRAM = 3  # bytes an n-gram
BITS = 15  # of a codeword at least; more languages take longer ones
TRAINING_ROWS = 4000  # over all languages; each has the same share of them
TEXTS_AT_ONCE = 100  # whose n-grams are held in memory, 32 KB each
LEAST_ROWS = 20  # of each language, however many there are
AMBIGUOUS = 0.6  # a score below this is flagged
UNKNOWN = "und"


def gram_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the square roots of its n-grams' shares, by bucket; zeros where it has none."""
    data, bounds = text_bytes(texts)
    out = np.zeros((len(bounds) - 1, BUCKETS), np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        counts = np.zeros(BUCKETS, np.int64)
        for at in range(a, b - GRAM + 1, 1 << 20):  # long texts part by part
            raw = data[at: min(b, at + (1 << 20) + GRAM - 1)].astype(np.uint32)
            code = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
            counts += np.bincount(code * np.uint32(0x9E3779B1) >> np.uint32(32 - 13), minlength=BUCKETS)
        if total := counts.sum():
            out[i] = np.sqrt(counts / total)
    return out


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class, chosen so that the nearest two differ in many bits."""
    bits = max(BITS, 6 * math.ceil(math.log2(max(2, classes))))
    best, best_distance = None, -1
    for seed in range(200):
        rng = np.random.default_rng(seed)
        code = rng.choice([-1.0, 1.0], (classes, bits))
        apart = (bits - code @ code.T) / 2 + bits * np.eye(classes)
        useful = (np.abs(code.sum(axis=0)) < classes).all() if classes > 1 else True
        if useful and apart.min() > best_distance:
            best, best_distance = code, apart.min()
    return best if best is not None else code


class LanguageModel:
    def __init__(self, languages: list[str], code: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.languages, self.code, self.weights, self.bias = languages, code, weights, bias

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and whether it is ambiguous, for each text.

        A text that is null or has no letter gets ``und``, a score of 0, and is ambiguous.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        margins = [gram_shares(texts.slice(at, TEXTS_AT_ONCE)) @ self.weights for at in range(0, len(texts), TEXTS_AT_ONCE)]
        margins = np.concatenate([np.empty((0, len(self.bias))), *margins]) + self.bias
        # The logistic loss of each bit, if the codeword were right; its sum is the distance.
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)
        chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
        chances /= chances.sum(axis=1, keepdims=True)
        best, score = chances.argmax(axis=1), chances.max(axis=1)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        return ([self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)],
                np.where(lettered, score, 0.0), ~lettered | (score < AMBIGUOUS))


def _language_sample(labelled: DataFrame, rows: int):
    """``text, lang`` of some rows of every language, picked by a hash, at least ``LEAST_ROWS`` where there are as many."""
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    each = max(LEAST_ROWS, rows // max(1, usable.select("lang").distinct().count()))
    key = F.xxhash64("doc_id", "text")
    # Only hashes are ranked, never the texts.
    last = top_k_per_group(usable.select("lang", key.alias("key")), ["lang"], [F.asc("key")], each, spread_by="key") \
        .groupBy("lang").agg(F.max("key").alias("last"))
    picked = usable.withColumn("key", key).join(F.broadcast(last), "lang").where("key <= last")
    return picked.dropDuplicates(["lang", "key"]).orderBy("doc_id", "key").select("text", "lang").toArrow()


def train_languages(labelled: DataFrame, rows: int = TRAINING_ROWS, epochs: int = 60) -> LanguageModel:
    """Fit the classifiers on about ``rows`` of the rows ``doc_id, text, lang``, as many of each language.

    Every language of the table can be predicted, however rare. Rows without text or language are
    passed over. With no rows left, every text is ``und``.
    """
    sample = _language_sample(labelled, rows)
    langs = sample["lang"].to_pylist()
    languages = sorted(set(langs))
    code = codewords(max(1, len(languages)))
    if not languages:
        return LanguageModel([], code, np.zeros((BUCKETS, BITS)), np.zeros(BITS))
    bits = code.shape[1]
    target = code[[languages.index(x) for x in langs]].astype(np.float32)
    x = gram_shares(sample["text"])
    # Each language counts alike, however many rows it has.
    weight = np.array([len(langs) / len(languages) / langs.count(k) for k in languages], np.float32)
    weight = weight[[languages.index(k) for k in langs]][:, None]
    weights, bias = np.zeros((BUCKETS, bits), np.float32), np.zeros(bits, np.float32)
    speed = np.zeros_like(weights)
    for _ in range(epochs):
        pull = weight * target / (1 + np.exp(target * (x @ weights + bias))) / len(x)
        speed = 0.9 * speed + x.T @ pull - 1e-6 * weights
        weights += 20 * speed
        bias += 2 * pull.sum(axis=0)
    return LanguageModel(languages, code, weights, bias)


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", keep=("doc_id",),
                       prefix: str = "") -> DataFrame:
    """``keep`` and ``lang_pred, score, ambiguous`` (each name after ``prefix``) for each whole text."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # of fixed size
    fields = f"`{prefix}lang_pred` string, `{prefix}score` double, `{prefix}ambiguous` boolean"
    return add_columns(df, text, fields, lambda texts: _typed(shared.value.predict(texts)), keep)


def _typed(found):
    return pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()), pa.array(found[2], pa.bool_())


def fold(df_column, folds: int):
    """A document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col(df_column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from all folds of four but one.

    Columns ``doc_id, held_out, lang_pred, score, ambiguous``.
    """
    docs = documents(spark, tables_dir)
    model = train_languages(docs.where(fold("doc_id", 4) != 2))
    return identify_languages(docs, model) \
        .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")
