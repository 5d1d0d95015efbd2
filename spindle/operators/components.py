"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path


def _written(df: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again, which cuts the lineage."""
    path = work_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``a, b``).

    The component is its smallest node. Each turn links every node's larger neighbours, then
    its smaller ones, to the smallest of them, until only stars are left. Only minima are
    aggregated, so a node may have any number of links. Links of a node to itself and
    repeated links are allowed; rows with a null are passed over.
    """
    ordered = links.where("a is not null and b is not null and a != b") \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = _written(ordered), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = _written(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = _written(joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        # Alike twice in a row: no link has moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
