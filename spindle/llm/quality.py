"""Text quality by a small convolutional network over bytes, trained and run in numpy.

Bytes are embedded, and learned filters slide over chunks of ``CHUNK`` bytes that overlap by
half and cover the whole text. Each filter keeps its highest response; a logistic layer
combines them into the probability that a text is good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table
from .columns import add_columns, bounded_sample, documents
from .languages import fold
from .words import text_bytes

CHUNK = 16  # bytes
HALF = CHUNK // 2
WIDTH = 8  # numbers that stand for a byte
FILTERS = 24
TRAINING_ROWS = 4000  # at most
ACCEPTED = 0.3  # a text with this score or more is good
SEGMENT = 1 << 16  # half chunks whose responses are computed at once, in some 40 MB


class QualityNetwork:
    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.p = {
            "bytes": rng.normal(0, 0.5, (256, WIDTH)).astype(np.float32),
            "first": rng.normal(0, 0.15, (HALF * WIDTH, FILTERS)).astype(np.float32),
            "second": rng.normal(0, 0.15, (HALF * WIDTH, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": np.zeros(FILTERS, np.float32), "base": np.zeros(1, np.float32),
        }

    def strongest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest response of every filter in each text, the half chunk it begins at, and all half chunks.

        Texts are padded with zero bytes, so that an empty one still has a chunk.
        """
        data, bounds = text_bytes(texts)
        sizes = np.diff(bounds)
        halves = np.maximum(-(-sizes // HALF), 1) + 1
        starts = np.concatenate([[0], np.cumsum(halves)])
        padded = np.zeros(starts[-1] * HALF, np.uint8)
        padded[np.arange(len(data)) + np.repeat(starts[:-1] * HALF - bounds[:-1], sizes)] = data
        padded = padded.reshape(-1, HALF)
        top = np.full((len(sizes), FILTERS), -np.inf, np.float32)
        at = np.zeros((len(sizes), FILTERS), np.int64)
        row = 0
        while row < len(sizes):  # whole texts together, as many as fit; a long one alone
            to = max(row + 1, int(np.searchsorted(starts, starts[row] + SEGMENT, "right")) - 1)
            for lo in range(starts[row], starts[to] - 1, SEGMENT):
                hi = min(starts[to], lo + SEGMENT + 1)
                seen = self.p["bytes"][padded[lo:hi]].reshape(hi - lo, -1)
                response = seen[:-1] @ self.p["first"] + seen[1:] @ self.p["second"]
                if to > row + 1:
                    response[starts[row + 1: to] - 1 - lo] = -np.inf  # chunks that would join two texts
                cuts = np.maximum(starts[row:to], lo) - lo
                high = np.maximum.reduceat(response, cuts, axis=0)
                better = high > top[row:to]
                top[row:to][better] = high[better]
                if self.training:
                    for k in range(to - row):
                        end = cuts[k + 1] if k + 1 < to - row else len(response)
                        at[row + k][better[k]] = lo + cuts[k] + response[cuts[k]: end].argmax(axis=0)[better[k]]
            row = to
        return top, at, padded

    training = False

    def score(self, texts: pa.Array) -> np.ndarray:
        top, _, _ = self.strongest(texts)
        return 1 / (1 + np.exp(-(np.tanh(top + self.p["bias"]) @ self.p["out"] + self.p["base"]).astype(float)))

    def fit(self, texts: pa.Array, good: np.ndarray, epochs: int = 12, batch: int = 64) -> None:
        """Adam on the logistic loss, both classes weighted alike."""
        self.training = True
        rng = np.random.default_rng(9)
        share = min(max(good.mean(), 0.01), 0.99)
        weight = np.where(good > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for lo in range(0, len(order), batch):
                rows = order[lo: lo + batch]
                grads = self._gradients(texts.take(pa.array(rows)), good[rows], weight[rows])
                step += 1
                for k, g in grads.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        self.training = False

    def _gradients(self, texts: pa.Array, good: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        top, at, padded = self.strongest(texts)
        hidden = np.tanh(top + self.p["bias"])
        chance = 1 / (1 + np.exp(-(hidden @ self.p["out"] + self.p["base"])))
        error = ((chance - good) * weight / len(good)).astype(np.float32)
        back = error[:, None] * self.p["out"] * (1 - hidden**2)  # only the strongest chunk learns
        first, second = padded[at], padded[at + 1]  # text, filter, byte
        grads = {"out": hidden.T @ error + 1e-4 * self.p["out"], "base": error.sum(keepdims=True),
                 "bias": back.sum(axis=0), "bytes": np.zeros_like(self.p["bytes"])}
        for name, raw in (("first", first), ("second", second)):
            seen = self.p["bytes"][raw].reshape(*raw.shape[:2], -1)
            grads[name] = np.einsum("tf,tfe->ef", back, seen)
            np.add.at(grads["bytes"], raw.ravel(),
                      (back[:, :, None] * self.p[name].T[None]).reshape(-1, WIDTH))
        return grads


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityNetwork:
    """Fit a network on at most ``rows`` documents with a label, picked by a hash of their ids.

    ``docs`` holds ``doc_id, text`` and ``labels`` holds ``doc_id, quality``. Texts are read for the picked ids
    only. Null labels are passed over; a null text counts as empty. With no rows the network gives every text 0.5.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")) \
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    picked = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, rows)), "doc_id")
    sample = picked.dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "quality").toArrow()
    network = QualityNetwork()
    if sample.num_rows:
        network.fit(sample["text"].combine_chunks(), sample["quality"].to_numpy().astype(np.float32))
    return network


def score_quality(df: DataFrame, network: QualityNetwork, text: str = "text", keep=("doc_id",),
                  prefix: str = "") -> DataFrame:
    """``keep`` and ``score, predicted`` (each name after ``prefix``) for each whole text, empty ones too."""
    shared = df.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def compute(texts: pa.Array):
        score = shared.value.score(texts)
        return pa.array(score, pa.float64()), pa.array((score >= ACCEPTED).astype(np.int32), pa.int32())

    return add_columns(df, text, f"`{prefix}score` double, `{prefix}predicted` int", compute, keep)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, quality`` of the labelled documents outside the held-out fold of five."""
    return table(spark, tables_dir, "labels").select("doc_id", "quality").where(fold("doc_id", 5) != 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality. Columns ``doc_id, held_out, score, predicted``."""
    docs = documents(spark, tables_dir)
    return score_quality(docs, train_quality(docs, training_labels(spark, tables_dir))) \
        .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
