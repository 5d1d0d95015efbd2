"""Token ids in bit-packed files, read back by numpy.

Every id takes as many bits as the vocabulary needs. A file holds whole documents in
ascending order of their ids: a header, the document ids, where each document's tokens
begin, where each block begins, and the packed blocks. A block holds ``BLOCK`` ids, so it
ends on a byte and can be read without those before it.

Tasks write files of their own, each under a name never used twice. A manifest, written by
Spark when all tasks have ended, says which files count: what lost or repeated task
attempts leave behind is never read.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from .columns import SLICE_ROWS, documents
from .word_tokens import END_ID, share_tokenizer, shared_encoder

MAGIC = b"TOKBITS1"
HEADER = struct.Struct("<8sIIQQ")  # magic, bits an id, ids a block, documents, ids
BLOCK = 4096  # ids; a multiple of 8
FILE_IDS = 8_000_000  # a file is closed once it holds as many
NO_ID = -(1 << 63)  # stands in a file for a document without an id; such documents come first


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, the highest bit first; the last byte is filled with zeros."""
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, 4 - bits // 8:].tobytes()
    wide = np.unpackbits(octets, axis=1)
    return np.packbits(wide[:, 32 - bits:]).tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    if bits % 8 == 0:
        octets = np.zeros((count, 4), np.uint8)
        octets[:, 4 - bits // 8:] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
        return octets.view(">u4").ravel().astype("<u4")
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = flat
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


def write_file(path: str, doc_ids: list[int], tokens: list[np.ndarray], bits: int) -> None:
    ids = np.concatenate(tokens) if tokens else np.empty(0, "<u4")
    blocks = [pack(ids[at: at + BLOCK], bits) for at in range(0, len(ids), BLOCK)]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype("<u8")
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in blocks])]).astype("<u8")
    store, where = fs.FileSystem.from_uri(path)
    with store.open_output_stream(where) as out:
        out.write(HEADER.pack(MAGIC, bits, BLOCK, len(doc_ids), len(ids)))
        out.write(np.array(doc_ids, "<i8").tobytes() + starts.tobytes() + offsets.tobytes())
        for block in blocks:
            out.write(block)


class TokenFile:
    """Random access to one file: any range of ids, from just the blocks that hold it."""

    def __init__(self, path: str):
        store, where = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(where)
        magic, self.bits, self.block, docs, self.n_ids = HEADER.unpack(self.file.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.doc_ids = np.frombuffer(self.file.read(8 * docs), "<i8")
        self.starts = np.frombuffer(self.file.read(8 * (docs + 1)), "<u8").astype(np.int64)
        blocks = -(-self.n_ids // self.block)
        self.offsets = np.frombuffer(self.file.read(8 * (blocks + 1)), "<u8").astype(np.int64)
        self.data_at = self.file.tell()

    def read(self, start: int, stop: int) -> np.ndarray:
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block, -(-stop // self.block)
        self.file.seek(self.data_at + int(self.offsets[first]))
        data = self.file.read(int(self.offsets[last] - self.offsets[first]))
        base = first * self.block
        return unpack(data, min(last * self.block, self.n_ids) - base, self.bits)[start - base: stop - base]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, first position in the file, and token ids."""
        at = 0
        while at < len(self.doc_ids):
            # As many documents at a time as begin within a few blocks.
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + 64 * self.block)) - 1)
            ids = self.read(self.starts[at], self.starts[to])
            for k in range(at, to):
                yield (int(self.doc_ids[k]), int(self.starts[k]),
                       ids[self.starts[k] - self.starts[at]: self.starts[k + 1] - self.starts[at]])
            at = to

    def close(self) -> None:
        self.file.close()


def write_token_files(df: DataFrame, folder: str, tokenizer, text: str = "text",
                      doc_id: str = "doc_id", file_ids: int = FILE_IDS) -> DataFrame:
    """Encode whole texts and write them below ``folder``, in ascending order of ``doc_id``.

    Each document ends with the end id; a null or empty text is that id alone. Rows with equal
    ids are kept, next to each other, and rows without an id come first. Returns the manifest: ``path, n_docs, n_ids`` and
    ``first_id``, the number of ids in all files before.
    """
    spark = df.sparkSession
    data, manifest = f"{folder}/data", f"{folder}/manifest"
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(data)
    fs_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(fs_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        bits = max(1, (encoder.size - 1).bit_length())
        end, part = np.array([END_ID], "<u4"), TaskContext.get().partitionId()
        ids, tokens, size, written = [], [], 0, 0

        def close_file() -> pa.RecordBatch:
            path = f"{data}/{part:06d}-{written:04d}-{uuid.uuid4().hex[:12]}.tok"
            write_file(path, ids, tokens, bits)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([written], pa.int32()),
                "path": [path], "n_docs": [len(ids)], "n_ids": [size]})

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                for i, packed in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1))):
                    ids.append(i)
                    tokens.append(np.concatenate([np.frombuffer(packed, "<u4"), end]))
                    size += len(tokens[-1])
                    if size >= file_ids:
                        yield close_file()
                        ids, tokens, size, written = [], [], 0, written + 1
        if ids:
            yield close_file()

    ordered = df.select(F.coalesce(df[doc_id].cast("long"), F.lit(NO_ID)).alias("id"), df[text].alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, "part int, number int, path string, n_docs long, n_ids long") \
        .write.parquet(manifest)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row a file, of millions of ids each, so a single task can put them in order.
    return spark.read.parquet(manifest).select(
        "path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before) and packed ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file, rows = TokenFile(path), []
                for row in file.documents():
                    rows.append(row)
                    if len(rows) == SLICE_ROWS:
                        yield as_batch(rows, first)
                        rows = []
                yield as_batch(rows, first)
                file.close()

    def as_batch(rows, first) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([None if r[0] == NO_ID else r[0] for r in rows], pa.int64()),
            "start": pa.array([r[1] + first for r in rows], pa.int64()),
            "ids": pa.array([r[2].tobytes() for r in rows], pa.binary())})

    # A task for each file, which the few bytes of the manifest alone would not get.
    spread = manifest.select("path", "first_id").repartitionByRange(max(1, manifest.count()), "first_id")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and list where each document lies.

    Columns ``doc_id, start, n_tokens, ids_crc32``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = share_tokenizer(spark, os.path.join(folder, "word_bpe_49k.json"))
    manifest = write_token_files(documents(spark, tables_dir), work_path(spark, "token-files"), tokenizer)
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
