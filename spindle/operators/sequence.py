"""Order-dependent scans over topic partitions, split into parallel chunks.

A running value along the offsets of a partition (here, the greatest earlier
timestamp) is computed as a two-level scan: offsets are cut into fixed-size
chunks, each chunk's aggregate is combined with those of the chunks before it
(a small table), and rows are then scanned inside their own chunk only. No
task ever holds more than one chunk, however large a partition grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, value: str, part: str = "partition", order: str = "offset",
               chunk: int = 1_000_000, out: str = "max_before") -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``part`` with a lower ``order``.

    Null when there is no earlier row. Rows sharing an ``order`` value do not
    see each other.
    """
    c = df.withColumn("_chunk", F.expr(f"`{order}` div {int(chunk)}"))
    per_chunk = c.groupBy(part, "_chunk").agg(F.max(value).alias("_cmax"))
    w_chunks = Window.partitionBy(part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(part, "_chunk", F.max("_cmax").over(w_chunks).alias("_carry"))
    w_rows = (Window.partitionBy(part, "_chunk").orderBy(F.col(order))
              .rangeBetween(Window.unboundedPreceding, -1))
    inner = c.withColumn("_inner", F.max(value).over(w_rows))
    return (inner.join(carried, [part, "_chunk"], "left")
            .withColumn(out, F.greatest(F.col("_inner"), F.col("_carry")))
            .drop("_chunk", "_inner", "_carry"))


def trailing_sum(df: DataFrame, seconds: str, value: str, span: int, out: str = "trailing",
                 block: int = 86_400, partition_by: list[str] | None = None,
                 include_current: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows whose ``seconds`` lie in ``[t - span, t)``.

    With ``include_current`` the span is ``[t - span, t]`` (rows at ``t``
    itself count, this one included). Sums run within ``partition_by`` groups.
    Rows are cut into time blocks of ``block`` units; each block also receives
    a copy of the rows from the last ``span`` units of the block before, as
    context only. The running sum then needs no task larger than one block
    plus ``span`` of one group, however long the series runs or however large
    the group. ``span`` must not exceed ``block``.
    """
    if span > block:
        raise ValueError("span must not exceed block")
    groups = list(partition_by or [])
    t = F.col(seconds)
    own_block = F.floor(t / F.lit(block))
    own = df.withColumn("_block", own_block).withColumn("_own", F.lit(True))
    context = (df.where(t - own_block * F.lit(block) >= F.lit(block - span))
               .withColumn("_block", own_block + 1).withColumn("_own", F.lit(False)))
    w = Window.partitionBy(*groups, "_block").orderBy(t).rangeBetween(-span, 0 if include_current else -1)
    summed = own.unionByName(context).withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))
    return summed.where("_own").drop("_block", "_own")
