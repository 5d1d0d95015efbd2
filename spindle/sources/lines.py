"""Line sources and sinks.

Text input is read with Spark's text source, one row per line. Line tables (a
Parquet table of ``path, line_no, value``) are accepted too, so jobs can run on
lines that were already landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The columns in ``schema`` of a table that a job wrote; no rows if the job had none to write."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_text_lines(spark: SparkSession, root: str, name_glob: str = "*", line_sep: str = "\n") -> DataFrame:
    """Every line of every file at any depth under ``root`` whose name matches ``name_glob``.

    Returns ``path, value``: ``path`` is the file's path relative to ``root``.
    Blank lines and every character of a line are kept; only the LF
    terminator is removed.
    """
    root = root.rstrip("/")
    df = (spark.read.option("lineSep", line_sep)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", name_glob)
          .text(root))
    prefix = _qualified(root) + "/"
    file_path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?(?=/)", "file:")
    rel = F.when(file_path.startswith(prefix), F.substring(file_path, len(prefix) + 1, 1 << 30))
    return df.select(rel.alias("path"), F.col("value"))


def _qualified(path: str) -> str:
    """``path`` as a URI, local paths in the ``file:/...`` form."""
    if path.startswith("file:"):
        return "file:/" + path[5:].lstrip("/")
    if "://" in path:
        return path
    return "file:" + os.path.abspath(path)


def read_lines(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Lines as ``path, line_no, value``.

    ``fmt='parquet'`` reads a line table; ``fmt='text'`` reads text files (a glob
    or folder), with ``line_no`` left null since Spark does not track it. Their
    lines end at LF, CRLF or CR. Spark passes over files whose names begin with
    ``_`` or ``.``.
    """
    if fmt == "parquet":
        return spark.read.parquet(location).select("path", "line_no", "value")
    if fmt == "text":
        return (spark.read.text(location)
                .select(F.col("_metadata.file_path").alias("path"),
                        F.lit(None).cast("bigint").alias("line_no"), "value"))
    raise ValueError(f"unknown line format {fmt!r}")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a table as Parquet files; returns the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_text_lines(df: DataFrame, path: str, column: str = "row", mode: str = "errorifexists") -> str:
    """Write one LF-terminated line per row of ``column``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
    return path


def read_text_rows(spark: SparkSession, path: str, column: str = "row") -> DataFrame:
    """Read back files written by :func:`write_text_lines`."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)
