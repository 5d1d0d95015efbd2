"""Text files as they were delivered: any file name, any line ends.

Spark's own file sources pass over names that begin with ``_`` or ``.``. These files are
read through Arrow's file systems instead, from any storage that Arrow and the executors can reach.
"""

from __future__ import annotations

import io
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ..session import local_path

#: Bytes of files that one task should read.
BYTES_PER_TASK = 128 << 20


def read_delivered_lines(spark: SparkSession, root: str, name_glob: str = "*.txt",
                         lines_per_batch: int = 4096) -> DataFrame:
    """Every line of the UTF-8 files at any depth under ``root`` whose names match: ``path, value``.

    A line ends at LF, CRLF or CR, also mixed in one file; the last one needs no end. A byte-order
    mark that opens a file is dropped. ``path`` is relative to ``root``. The driver lists names and sizes only; each
    file is streamed by one task, a batch of lines at a time.
    """
    uri = local_path(root)
    storage, base = fs.FileSystem.from_uri(uri)
    base = base.rstrip("/")
    files = [f for f in storage.get_file_info(fs.FileSelector(base, recursive=True))
             if f.type == fs.FileType.File and fnmatchcase(f.base_name, name_glob)]
    wanted = sum(f.size for f in files) // BYTES_PER_TASK + spark.sparkContext.defaultParallelism
    paths = spark.createDataFrame([(f.path[len(base) + 1:],) for f in files], "path string")

    def lines(batches):
        storage, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with storage.open_input_stream(f"{base.rstrip('/')}/{path}") as raw:
                    text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline=None)
                    while part := [line.removesuffix("\n") for line in islice(text, lines_per_batch)]:
                        yield pa.RecordBatch.from_pydict({"path": [path] * len(part), "value": part})

    return paths.repartition(max(1, min(len(files), wanted))).mapInArrow(lines, "path string, value string")
