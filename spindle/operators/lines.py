"""Header removal, key/value extraction and rejected-line capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lines as L


def drop_headers(df: DataFrame, value: str = "value", prefix: str = L.HEADER_PREFIX) -> DataFrame:
    """Remove header lines: every line whose raw text starts with ``prefix``.

    The test is case-sensitive and untrimmed and applies to every line, so a
    header in the middle of a file is removed too, while ``Key,...`` is data.
    """
    return df.where(~L.is_header(value, prefix))


def with_line_fields(df: DataFrame, value: str = "value", sep: str = L.SEPARATOR,
                     width: int = L.VALUE_WIDTH) -> DataFrame:
    """Add ``fields`` (count), ``key`` and ``val`` parsed from the line.

    ``key`` and ``val`` are only meaningful where ``fields > width``.
    """
    parts = L.split_fields(value, sep)
    return df.select(
        "*",
        L.field_count(value, sep).alias("fields"),
        L.line_key(parts).alias("key"),
        L.line_value(parts, width, sep).alias("val"),
    )


def extract_key_value(df: DataFrame, value: str = "value", sep: str = L.SEPARATOR,
                      width: int = L.VALUE_WIDTH, keep: list[str] | None = None) -> DataFrame:
    """Valid, non-header lines as ``key`` and ``val`` (plus the ``keep`` columns).

    Headers are dropped first; lines with at most ``width`` fields are rejected
    and simply do not appear (see :func:`rejected_lines` for them).
    """
    keep = list(keep or [])
    parts = L.split_fields(value, sep)
    out = (drop_headers(df, value)
           .where(L.field_count(value, sep) > width)
           .select(*keep, parts.alias("_fields"))
           .select(*keep, L.line_key(F.col("_fields")).alias("key"),
                   L.line_value(F.col("_fields"), width, sep).alias("val")))
    return out


def rejected_lines(df: DataFrame, value: str = "value", sep: str = L.SEPARATOR,
                   width: int = L.VALUE_WIDTH) -> DataFrame:
    """Non-header lines with too few fields, with their field count ``fields``."""
    return (drop_headers(df, value)
            .withColumn("fields", L.field_count(value, sep))
            .where(F.col("fields") <= width))


def line_status(value: str | Column = "value", sep: str = L.SEPARATOR,
                width: int = L.VALUE_WIDTH) -> Column:
    """``header``, ``rejected`` or ``valid`` for each raw line."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(L.is_header(v), F.lit("header"))
            .when(L.field_count(v, sep) <= width, F.lit("rejected"))
            .otherwise(F.lit("valid")))
