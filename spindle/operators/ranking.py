"""Ranking helpers that never sort a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread_by: str | None = None, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    ``order`` must be a total order within a group (add a tie-breaker), so ranks
    are distinct. With ``spread_by`` given, rows are first ranked inside
    ``buckets`` hash buckets of that column, keeping ``k`` per bucket; the final
    ranking then sees at most ``k * buckets`` rows per group, however large the
    group is.
    """
    if spread_by is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
        w0 = Window.partitionBy(*group, bucket).orderBy(*order)
        df = (df.withColumn("_bucket", bucket).withColumn("_r0", F.row_number().over(w0))
              .where(F.col("_r0") <= k).drop("_bucket", "_r0"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, ranked 1..k (per-partition top-k, then a merge)."""
    leaders = df.orderBy(*order).limit(k)
    return leaders.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
