"""Positional parsing of comma-separated lines, as column expressions.

The rules mirror a plain ``String.split(",")``: no quoting, no trimming, and
trailing empty fields are discarded, so ``1,a,b,c,`` has four fields while
``1,a,b,c,,e`` has six. The empty line is one (empty) field and ``,,,,`` has none.
A line is valid when it has at least ``1 + width`` fields; its key is the first
field and its value the next ``width`` fields joined again by the separator.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines starting with this text (case-sensitive, untrimmed) are headers.
HEADER_PREFIX = "key"
#: Field separator of scan and inventory lines.
SEPARATOR = ","
#: Number of value fields after the key.
VALUE_WIDTH = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(value: str | Column, prefix: str = HEADER_PREFIX) -> Column:
    """True for a header line: a case-sensitive prefix match on the raw line."""
    return _col(value).startswith(prefix)


def strip_trailing_separators(value: str | Column, sep: str = SEPARATOR) -> Column:
    """The line without its run of trailing separators (trailing empty fields)."""
    return F.rtrim(_col(value), F.lit(sep))


def split_fields(value: str | Column, sep: str = SEPARATOR) -> Column:
    """Fields of a line, trailing empty fields dropped."""
    return F.split(strip_trailing_separators(value, sep), re.escape(sep), -1)


def field_count(value: str | Column, sep: str = SEPARATOR) -> Column:
    """Number of fields after trailing empty fields are dropped, counted without splitting.

    The empty line counts as one field; a line of separators only has none.
    """
    v = _col(value)
    stripped = strip_trailing_separators(v, sep)
    return (F.when(v == "", F.lit(1))
            .when(stripped == "", F.lit(0))
            .otherwise(F.length(stripped) - F.length(F.replace(stripped, F.lit(sep), F.lit(""))) + 1)).cast("int")


def line_key(fields: Column) -> Column:
    """First field: the join key, kept as an exact string."""
    return F.get(fields, 0)


def line_value(fields: Column, width: int = VALUE_WIDTH, sep: str = SEPARATOR) -> Column:
    """Fields 2..(width + 1) joined by the separator; later fields are ignored."""
    return F.array_join(F.slice(fields, 2, width), sep)


def normalize_key(key: str | Column) -> Column:
    """Spelling-insensitive form of a key.

    Leading and trailing spaces and tabs are stripped, letters lower-cased and
    leading zeros removed; a key of zeros only becomes ``0`` and the empty key
    stays empty.
    """
    trimmed = F.lower(F.regexp_replace(_col(key), r"\A[ \t]+|[ \t]+\z", ""))
    unpadded = F.regexp_replace(trimmed, r"^0+", "")
    return F.when((unpadded == "") & (trimmed != ""), F.lit("0")).otherwise(unpadded)


def iso_date(text: str | Column) -> Column:
    """A text that is exactly a calendar date ``yyyy-MM-dd`` as a date; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))


def fold_ascii(text: str | Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
