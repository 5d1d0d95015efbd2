"""Adding computed columns to a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.tables import table as read_table

#: Rows given to a column function at once, so that long texts don't pile up.
SLICE_ROWS = 1000


_kept: dict = {}
_asked = False


def kept_in_worker(key, make: Callable):
    """What ``make`` gives, kept for the next tasks of this Python worker that ask for the same key.

    A task of :func:`add_columns` that asks for nothing drops it, so a tokenizer doesn't fill the
    memory of the operators that come after it.
    """
    global _asked
    _asked = True
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def documents(spark, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def bounded_sample(df: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, picked by a hash of all their columns, so each run picks the same."""
    key = F.xxhash64(*df.columns)
    # Only hashes are put in order, never the rows themselves.
    last = df.select(key.alias("key")).orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    return df.where(key <= last).limit(rows) if last is not None else df.limit(0)


def _begin_task() -> None:
    global _asked
    _asked = False


def _drop_unasked() -> None:
    if _kept and not _asked:
        _kept.clear()


def add_columns(df: DataFrame, source: str, fields: str, compute: Callable[[pa.Array], Sequence],
                keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and new columns that ``compute`` derives from the column ``source``.

    ``fields`` is a DDL list of the new columns and ``compute`` returns their values in
    that order. Other columns of ``df`` are not read, and a kept column whose name is also
    in ``fields`` gives way to the new one, so names cannot clash.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in keep if c not in new.fieldNames()]
    read = kept if source in kept else [*kept, source]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    names = new.fieldNames()

    def added(part: pa.RecordBatch) -> pa.RecordBatch:
        columns = [part.column(read.index(c)) for c in kept]
        columns += [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(read.index(source)))]
        return pa.RecordBatch.from_arrays(columns, names=[*kept, *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _begin_task()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                yield added(batch.slice(at, SLICE_ROWS))
                _drop_unasked()
                # Arrow would keep what it has freed, in every worker of a machine.
                pa.default_memory_pool().release_unused()
            del batch  # before the next one is read

    return df.select(*[df[f"`{c}`"] for c in read]).mapInArrow(run, schema)
