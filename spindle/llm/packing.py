"""Pack documents into sequences of equal length, similar documents next to each other.

Each document's token counts, hashed to a fixed number of buckets, are projected to a few
dimensions. The documents are sorted by their place on a Hilbert curve through that space
and laid end to end; cutting the line every ``length`` tokens gives the sequences. Only the
last one can fall short, so there is next to no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from .columns import add_columns, documents
from .word_tokens import END_ID, share_tokenizer, shared_encoder

LENGTH = 2048  # tokens a sequence
DIMENSIONS, CURVE_BITS = 3, 16  # of the space that the curve runs through
BUCKETS = 1024  # that token ids are hashed to


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of whole-number points, each coordinate below ``2**bits``."""
    x = [points[:, d].astype(np.int64) for d in range(points.shape[1])]
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns that each smaller cube makes
        low = (1 << level) - 1
        for d in range(n):
            high = (x[d] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[d] = x[d] ^ swap if d else x[d]
    for d in range(1, n):  # Gray code
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(n):
            key = key << 1 | ((x[d] ^ turn) >> level & 1)
    return key


def curve_places(tokens: list[np.ndarray], size: int) -> np.ndarray:
    """Place on the curve of each document, from the mean direction of its tokens' buckets."""
    directions = np.random.default_rng(5).uniform(-1, 1, (BUCKETS, DIMENSIONS))
    bucket = (np.arange(size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.int16)
    means = np.array([np.bincount(bucket[ids], minlength=BUCKETS) @ directions / len(ids) for ids in tokens])
    points = (means.reshape(-1, DIMENSIONS) + 1) / 2 * ((1 << CURVE_BITS) - 1)
    return hilbert_keys(points.astype(np.int64), CURVE_BITS)


def pack_documents(df: DataFrame, tokenizer, text: str = "text", doc_id: str = "doc_id",
                   length: int = LENGTH) -> DataFrame:
    """Pieces of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` is the piece's place in its document, ``offset`` its place in the sequence and
    ``ids`` its packed token ids. Every document ends with the end id; a null or empty text is
    that id alone. Documents with equal ids are packed each by itself.
    """
    spark = df.sparkSession

    def measure(texts: pa.Array):
        encoder = shared_encoder(tokenizer)
        end = END_ID.to_bytes(4, "little")
        packed = [ids + end for ids in encoder.encode(texts)]
        tokens = [np.frombuffer(p, "<u4") for p in packed]
        return (pa.array(packed, pa.binary()), pa.array([len(t) for t in tokens], pa.int64()),
                pa.array(curve_places(tokens, encoder.size), pa.int64()))

    encoded = work_path(spark, "packing-ids")
    source = df.select(df[doc_id].alias("doc_id"), df[text].alias("text"))
    # A row's own number tells documents with equal ids apart.
    add_columns(source, "text", "ids binary, doc_tokens long, place long", measure) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(encoded)

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = at + np.cumsum(batch.column(1).to_numpy())
            starts = np.concatenate([[at], ends[:-1]])
            at = int(ends[-1]) if len(ends) else at
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ends), part), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["row", "part", "begin", "end"])

    # The sort moves only numbers; written down, its partitions stay as they are.
    line = work_path(spark, "packing-line")
    spark.read.parquet(encoded).select("row", "doc_tokens", "place", "doc_id") \
        .repartitionByRange("place", "doc_id", "row").sortWithinPartitions("place", "doc_id", "row") \
        .select("row", "doc_tokens").mapInArrow(lay, "row long, part int, begin long, end long") \
        .write.parquet(line)
    placed = spark.read.parquet(line)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("part").agg(F.max("end").alias("tokens")) \
        .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    where = placed.join(bases, "part").select("row", (F.col("base") + F.col("begin")).alias("at"))

    cuts = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))
    pieces = spark.read.parquet(encoded).drop("place").join(where, "row") \
        .select("doc_id", "doc_tokens", "ids", "at", F.explode(cuts).alias("sequence_id")) \
        .withColumn("start", F.greatest(F.col("sequence_id") * length - F.col("at"), F.lit(0))) \
        .withColumn("offset", F.col("at") + F.col("start") - F.col("sequence_id") * length) \
        .withColumn("length", F.least(F.col("doc_tokens") - F.col("start"), length - F.col("offset")))
    return pieces.select(
        "doc_id", "start", "length",
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", "offset")


def pack_with_file(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack_documents`` with the word-level vocabulary of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(df, share_tokenizer(df.sparkSession, os.path.join(folder, "word_bpe_49k.json")))


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece's ids as a checksum.

    Columns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    return pack_with_file(documents(spark, tables_dir), tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
