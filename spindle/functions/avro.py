"""Avro binary encoding of flat records of strings, as column expressions.

A record of strings is written as the concatenation of its fields; each field
is a zigzag varint of its UTF-8 byte length followed by the bytes. There is no
container header or schema id. Lengths count bytes, so ``'é'`` has length 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import EVENT_FIELDS

#: Bytes needed for the varint of any length below 2**31 (zigzag value < 2**32).
_MAX_VARINT_BYTES = 5


def varint(n: Column) -> Column:
    """Unsigned LEB128 varint of a non-negative long (below 2**35), as binary.

    The varint's bytes, read as one big-endian integer, are built with shifts
    and masks for each possible width and hexed once; this keeps the expression
    small enough for whole-stage code generation. Byte ``i`` holds the ``i``-th
    group of seven bits, with the high bit set on every byte but the last.
    """
    def as_integer(width: int) -> Column:
        total = None
        for i in range(width):
            byte = F.shiftright(n, 7 * i).bitwiseAND(F.lit(127))
            if i < width - 1:
                byte = byte.bitwiseOR(F.lit(128))
            term = F.shiftleft(byte, 8 * (width - 1 - i))
            total = term if total is None else total.bitwiseOR(term)
        return total

    value, width = None, None
    for w in range(1, _MAX_VARINT_BYTES):
        bound = n < F.lit(1 << (7 * w))
        value = F.when(bound, as_integer(w)) if value is None else value.when(bound, as_integer(w))
        width = F.when(bound, F.lit(2 * w)) if width is None else width.when(bound, F.lit(2 * w))
    value = value.otherwise(as_integer(_MAX_VARINT_BYTES))
    width = width.otherwise(F.lit(2 * _MAX_VARINT_BYTES))
    return F.unhex(F.lpad(F.hex(value), width, "0"))


def zigzag(n: Column) -> Column:
    """Zigzag mapping of a signed long: 0, -1, 1, -2 ... become 0, 1, 2, 3 ..."""
    return F.when(n >= 0, n * 2).otherwise(-n * 2 - 1)


def length_prefix(s: Column) -> Column:
    """The zigzag varint of a string's UTF-8 byte length (null for a null string)."""
    return varint(F.octet_length(s).cast("long") * 2)


def encode_string(s: Column) -> Column:
    """One Avro string: zigzag varint byte length, then the UTF-8 bytes."""
    return F.concat(varint(F.octet_length(s).cast("long") * 2), s.cast("binary"))


def encode_record(*fields: Column | str, name: str = "record") -> Column:
    """Avro datum of a record of non-null strings, in the given field order.

    A null field fails the query (the schema has no null branch) instead of
    silently producing a null payload.
    """
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    payload = F.concat(*[encode_string(c) for c in cols])
    return F.when(any_null, F.raise_error(F.lit(f"null field in {name}: Avro strings are required"))) \
        .otherwise(payload)


def encode_event(prefix: str = "") -> Column:
    """Payload of an endpoint-action event from its five named columns."""
    return encode_record(*[F.col(prefix + f) for f in EVENT_FIELDS], name="event")
