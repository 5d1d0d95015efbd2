"""Phrases whose words stand together more often than their parts would suggest.

Texts are cut into pieces at punctuation and line ends, and each language's pieces make a weighted
de Bruijn graph: its nodes are runs of three words, its edges runs of four that lead from one
node to the next. Only the longest run that begins at each word is counted. How often a shorter
run occurs follows from the graph: the sum of the edges that leave it, and of the pieces that end with it.

The texts of frequent runs are read off the graph too. A path that neither forks nor joins is
kept as one line of words, so a passage that many documents share is listed once and not run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bits import hash_bits, may_hold
from ..operators.ranking import top_k_per_group
from ..session import work_path
from .columns import documents
from .words import mix, span_hashes, text_bytes, word_spans

LONGEST = 4  # words of a phrase
LEAST = 30  # occurrences of a phrase
KEPT = 2000  # phrases of each language
SUBSUMED = 80  # percent of a phrase's occurrences that lie inside one longer phrase
UNKNOWN = "und"
SLICE_BYTES = 1 << 22  # of text whose graph is built at once
BUCKET_BYTES = 1 << 23  # of text for each task that adds up counts
FILTER_BITS = 27  # binary logarithm of the bits that tell which runs can be frequent: 16 MB, whatever the corpus

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_PARTS = _BREAKS.copy()
_PARTS[[0x20, 0x09]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Runs:
    """Every word's runs: ``ids[k]`` names the run of ``k`` words that begins there, ``reach`` is the longest."""

    def __init__(self, texts: pa.Array, langs: list[str]):
        self.data, bounds = text_bytes(texts)
        self.first, self.last = word_spans(self.data, bounds, _PARTS)
        n = len(self.first)
        roots = {x: xxhash.xxh3_64_intdigest(x) for x in set(langs)}
        row = np.searchsorted(bounds, self.first, "right") - 1
        self.lang = row
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[self.data], dtype=np.int64)])[self.first]
        joined = (row[1:] == row[:-1]) & (breaks[1:] == breaks[:-1])
        words = span_hashes(self.data, self.first, self.last)
        self.ids = [np.array([roots[x] for x in langs], np.uint64)[row]]
        self.reach = np.zeros(n, np.int8)
        open_run = np.ones(n, bool)
        for k in range(LONGEST):
            following = np.zeros(n, np.uint64)
            following[: n - k] = words[k:]
            self.ids.append(mix(self.ids[-1] * _STEP + following))
            self.reach += open_run
            ahead = np.zeros(n, bool)
            ahead[: max(0, n - k - 1)] = joined[k:]
            open_run &= ahead

    def counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and numbers of the runs of each length, from the longest to the empty one, which counts all words.

        Edges are counted; the flow that enters a shorter run is handed on from what continues it.
        """
        at, flow = np.empty(0, np.int64), np.empty(0, np.int64)
        for k in range(LONGEST, -1, -1):
            ended = np.flatnonzero(self.reach == k)
            at, flow = np.concatenate([at, ended]), np.concatenate([flow, np.ones(len(ended), np.int64)])
            ids = self.ids[k][at]
            order = np.argsort(ids)
            ids = ids[order]
            starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else order
            flow = np.add.reduceat(flow[order], starts) if len(ids) else flow
            at = at[order][starts]
            yield ids[starts], flow

    def paths(self, frequent: np.ndarray) -> Iterator[tuple[int, str]]:
        """Row and words of texts that together hold each run whose id is among the ``frequent`` bits."""
        longest = np.zeros(len(self.first), np.int8)
        for k in range(1, LONGEST + 1):
            longest[may_hold(frequent, self.ids[k]) & (self.reach >= k) & (longest == k - 1)] = k
        for k in range(1, LONGEST):  # runs that nothing longer holds, each where it stands first
            at = np.flatnonzero(longest >= k)
            at = at[np.unique(self.ids[k][at], return_index=True)[1]]
            yield from self._texts(at[longest[at] == k], k)
        edges = np.flatnonzero(longest == LONGEST)
        if len(edges):
            edges = np.sort(edges[np.unique(self.ids[LONGEST][edges], return_index=True)[1]])
            nodes = self.ids[LONGEST - 1]
            out, into = nodes[edges], nodes[edges + 1]
            single = np.isin(into, _once(out)) & np.isin(into, _once(into))
            # An edge goes on into the next one where just these two meet in a node.
            ends = np.concatenate([(edges[1:] != edges[:-1] + 1) | ~single[:-1], [True]])
            starts = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])
            yield from self._texts(edges[starts], edges[ends] - edges[starts] + LONGEST)

    def _texts(self, at: np.ndarray, words) -> Iterator[tuple[int, str]]:
        ends = self.last[at + words - 1]
        for row, a, b in zip(self.lang[at].tolist(), self.first[at].tolist(), ends.tolist()):
            yield row, b" ".join(self.data[a:b].tobytes().lower().split()).decode()


def _once(ids: np.ndarray) -> np.ndarray:
    found, n = np.unique(ids, return_counts=True)
    return found[n == 1]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, list[str]]]:
    """The runs of ``lang, text`` rows, in parts of bounded size; a longer text is a part by itself."""
    for batch in batches:
        langs = batch.column(0).to_pylist()
        _, bounds = text_bytes(batch.column(1))
        at = 0
        while at < len(langs):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            yield Runs(batch.column(1).slice(at, to - at), langs[at:to]), langs[at:to]
            at = to


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones: sorted ids and small counts shrink so."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(blocks: list[bytes], kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for b in blocks])


def run_counts(texts: DataFrame, least: int) -> DataFrame:
    """``id, f`` of the runs that occur ``least`` times or more in the rows ``lang, text``.

    Tasks send sorted ids in blocks, one for each range of ids, so a run takes few bytes however
    often it occurs, and each range is added up by a task of its own.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) + 7
    cuts = np.array([k * (1 << 64) // buckets for k in range(1, buckets)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, _ in _slices(batches):
            for ids, n in runs.counts():
                ends = [0, *np.searchsorted(ids, cuts).tolist(), len(ids)]
                filled = [k for k in range(buckets) if ends[k] < ends[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()),
                     *[pa.array([_planes(x[ends[k]: ends[k + 1]]) for k in filled], pa.binary()) for x in (ids, n)]],
                    names=["bucket", "ids", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(i, n) for b in batches for i, n in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]
        if blocks:
            ids, n = _from_planes([i for i, _ in blocks], np.uint64), _from_planes([n for _, n in blocks], np.int64)
            blocks.clear()
            order = np.argsort(ids)
            ids = ids[order]
            starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            total = np.add.reduceat(n[order], starts)
            kept = total >= least
            yield pa.RecordBatch.from_arrays([pa.array(ids[starts][kept].view(np.int64)), pa.array(total[kept])], ["id", "f"])

    return texts.mapInArrow(count, "bucket int, ids binary, n binary") \
        .repartitionById(buckets, "bucket").mapInArrow(add, "id long, f long")


def phrase_counts(df: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> DataFrame:
    """``lang, phrase, words, f`` for each run of up to four words that occurs ``least`` times or more.

    The phrase of no words stands for all words of the language. A null language is ``und``.
    """
    spark = df.sparkSession
    texts = df.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")) \
        .where("text is not null")
    path = work_path(spark, "run-counts")
    run_counts(texts, least).write.parquet(path)
    counts = spark.read.parquet(path)
    bits = spark.sparkContext.broadcast(hash_bits(counts, "id", FILTER_BITS))

    def read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, langs in _slices(batches):
            found = {(langs[row], words) for row, words in runs.paths(bits.value)}
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], ["lang", "path"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = Runs(batch.column(1), batch.column(0).to_pylist())
            sizes = np.diff(np.searchsorted(runs.first, text_bytes(batch.column(1))[1]))
            starts = np.cumsum(sizes) - sizes
            ids = np.array([xxhash.xxh3_64_intdigest(x) for x in batch.column(0).to_pylist()], np.uint64)
            for k in range(1, LONGEST + 1):
                ids[sizes == k] = runs.ids[k][starts[sizes == k]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes.astype(np.int32)), pa.array(ids.view(np.int64))],
                ["lang", "phrase", "words", "id"])

    words = F.split("path", " ")
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.size(words)))
    windows = F.flatten(F.transform(sizes, lambda k: F.transform(
        F.sequence(F.lit(1), F.size(words) - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))))
    phrases = texts.mapInArrow(read_paths, "lang string, path string").distinct() \
        .select("lang", F.explode(F.concat(F.array(F.lit("")), windows)).alias("phrase")).distinct()
    return phrases.mapInArrow(named, "lang string, phrase string, words int, id long") \
        .join(counts, "id").select("lang", "phrase", "words", "f")


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                 kept: int = KEPT) -> DataFrame:
    """Each language's ``kept`` best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``n`` the number of words. The phrase is cut in two where that
    gives the lowest score, ``2000000 * a / (l + r)``, with ``l`` and ``r`` the occurrences of
    both parts. Phrases that mostly occur inside one longer phrase are left out. Rows without
    text add nothing; repeated rows count each time.
    """
    spark = df.sparkSession
    path = work_path(spark, "phrase-counts")
    phrase_counts(df, text, lang, least).write.parquet(path)
    counts = spark.read.parquet(path)
    exact = "decimal(20,0)"
    found = counts.where((F.col("words") > 1) & (F.col("f") >= least)).withColumnRenamed("f", "a")
    words = F.split("phrase", " ")

    def part(name: str, start, length) -> DataFrame:
        return F.array_join(F.slice(words, start, length), " ").alias(name)

    cuts = found.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", part("left", F.lit(1), F.col("k")),
                part("right", F.col("k") + 1, F.col("words") - F.col("k")))
    parts = counts.select("lang", "phrase", "f")
    scored = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"]) \
        .withColumn("score", F.expr(f"(2000000 * cast(a as {exact})) div (cast(l as {exact}) + r)")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))))
    longer = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | F.expr(f"100 * cast(longer as {exact}) < {SUBSUMED} * cast(a as {exact})"))
    ranked = top_k_per_group(own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.asc("phrase")], kept, spread_by="phrase")
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of the documents in each language. Columns as :func:`collocations` gives them."""
    return collocations(documents(spark, tables_dir))
