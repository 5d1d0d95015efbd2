"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.lines import extract_key_value


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def main_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan lines: ``path, line_no, value``."""
    return table(spark, tables_dir, "main_text").select("path", "line_no", "value")


def lookup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory lines: ``path, line_no, value``."""
    return table(spark, tables_dir, "lookup_text").select("path", "line_no", "value")


def main_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid scan lines: ``path, line_no, key, val``."""
    return extract_key_value(main_lines(spark, tables_dir), keep=["path", "line_no"])


def lookup_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid inventory lines: ``path, line_no, key, val``."""
    return extract_key_value(lookup_lines(spark, tables_dir), keep=["path", "line_no"])
