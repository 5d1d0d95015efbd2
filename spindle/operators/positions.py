"""Topic positions (partition, offset) packed into one orderable value.

Offsets are non-negative longs, so ``partition * 2**63 + offset`` orders
positions by partition, then offset, and fits a ``decimal(38, 0)``. A min or
max of that single fixed-width value runs as a hash aggregate, where a min of
a struct would need sorting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_SPAN = Decimal(1 << 63)


def _span() -> Column:
    return F.lit(OFFSET_SPAN).cast("decimal(38,0)")


def position_code(partition: str = "partition", offset: str = "offset") -> Column:
    """``(partition, offset)`` as one decimal ordered like the pair."""
    return (F.col(partition).cast("decimal(38,0)") * _span() + F.col(offset).cast("decimal(38,0)")) \
        .cast("decimal(38,0)")


def position_partition(code: str | Column) -> Column:
    """The partition of a packed position (exact: the remainder is removed before dividing)."""
    c = F.col(code) if isinstance(code, str) else code
    return ((c - F.pmod(c, _span())) / _span()).cast("int")


def position_offset(code: str | Column) -> Column:
    """The offset of a packed position."""
    c = F.col(code) if isinstance(code, str) else code
    return F.pmod(c, _span()).cast("bigint")
