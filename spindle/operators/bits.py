"""A fixed number of bits that tell which hashes a table can hold.

Checking a row's hash against them drops nearly all rows that a join would drop, before anything is
shuffled. Their number doesn't grow with the table; a larger table only lets more rows pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = 1 << 15  # bits in one row of the aggregate


def hash_bits(df: DataFrame, column: str, log2_bits: int) -> np.ndarray:
    """Bytes with one bit set for the last ``log2_bits`` bits of each value of a long column."""
    low = F.col(column).bitwiseAND((1 << log2_bits) - 1)
    rows = df.select(F.floor(low / _ROW).alias("at"), (low % _ROW).alias("bit")) \
        .groupBy("at").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    out = np.zeros(1 << log2_bits - 3, np.uint8)
    for at, bits in zip(rows["at"].to_pylist(), rows["bits"].to_pylist()):
        out[at * _ROW // 8: at * _ROW // 8 + len(bits)] = np.frombuffer(bits, np.uint8)[: len(out)]
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash can be among those that the bits were made from."""
    low = hashes.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
