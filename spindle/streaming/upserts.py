"""Merging micro-batches of keyed rows into a table, idempotently.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key it touched. :func:`merge_batch` writes those rows under the
folder ``batch=<id>`` of the table, replacing that folder if the batch runs
again after a failure, so each micro-batch lands exactly once. Every so many
batches :func:`merger` also writes a snapshot, the latest row of every key.
:func:`read_merged` reads the newest snapshot and the batches after it, so its work does
not grow with the age of the stream. Older batches are left for the table's owner to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
SNAPSHOTS = "_snapshots"  # Spark passes over this folder when it reads the table itself


def merge_batch(batch: DataFrame, batch_id: int, table: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows into ``table`` (idempotent per batch id).

    Rows land under ``<partition_by folders>/batch=<id>``; only the folders of
    this batch id are replaced, so a re-run of the batch leaves one copy.
    """
    (batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), BATCH_COLUMN).parquet(table))


def merger(table: str, keys: list[str], snapshot_every: int = 100):
    """A ``foreachBatch`` function merging each micro-batch into ``table``, with regular snapshots."""
    def run(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table)
        if (batch_id + 1) % snapshot_every == 0:
            merge_batch(read_merged(batch.sparkSession, table, keys, batch.schema), batch_id, f"{table}/{SNAPSHOTS}")
    return run


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """The ids of the batches in a folder, from the names of its subfolders."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(at)] if files.exists(at) else []
    return [int(n.split("=")[1]) for n in names if n.startswith(BATCH_COLUMN + "=")]


def read_merged(spark: SparkSession, table: str, keys: list[str], schema=None) -> DataFrame:
    """The latest row per key: the one written by the highest batch id.

    With ``schema`` (the columns that the stream writes) a stream that has written nothing
    yet gives no rows instead of an error.
    """
    snapshots = f"{table}/{SNAPSHOTS}"
    newest = max(_batch_ids(spark, snapshots), default=-1)
    parts = [(table, [i for i in _batch_ids(spark, table) if i > newest]), (snapshots, [newest] if newest >= 0 else [])]
    read = [spark.read.option("basePath", folder).parquet(*[f"{folder}/{BATCH_COLUMN}={i}" for i in ids])
            for folder, ids in parts if ids]
    if not read:
        if schema is None:
            raise FileNotFoundError(f"no merged batches in {table}")
        return spark.createDataFrame([], schema)
    log = read[0] if len(read) == 1 else read[0].unionByName(read[1])
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col("_row." + c).alias(c) for c in values])


def compact(spark: SparkSession, table: str, keys: list[str], output: str) -> str:
    """Write the latest row per key of ``table`` as a new single-batch table at ``output``.

    Readers can switch to ``output``; the old table is left for its owner to drop.
    """
    latest = read_merged(spark, table, keys)
    merge_batch(latest, 0, output)
    return output
