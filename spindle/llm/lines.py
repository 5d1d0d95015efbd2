"""Removal of boilerplate lines: lines that different documents of many sites share.

HyperLogLog sketches of its sites and of the texts that hold it are kept for each distinct line
and merged by aggregation. Where an estimate is close to the threshold, both are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .columns import documents

MIN_SITES = 10
SKETCH_BITS = 10  # 1,024 registers: a standard error of about 3 %
CLOSE = 0.1  # of the threshold: within three standard errors


def _lines(df: DataFrame, text: str, doc_id: str, site: str) -> DataFrame:
    """Non-blank lines as hashes: ``doc_id, site, copy, line_no, line``; ``copy`` is the text's own hash."""
    whole = F.col(text)
    return df.select(F.col(doc_id).alias("doc_id"), F.col(site).alias("site"), F.xxhash64(whole).alias("copy"),
                     F.posexplode(F.split(whole, "\n")).alias("line_no", "line")) \
        .withColumn("line", F.btrim("line", F.lit(" \t\r"))).where("line != ''") \
        .withColumn("line", F.xxhash64("line"))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines on ``min_sites`` sites or more, and where each stands first.

    As many different texts must hold the line, so that one copied document isn't boilerplate.
    """
    shared = F.least(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)),
                     F.hll_sketch_estimate(F.hll_sketch_agg("copy", SKETCH_BITS)))
    counted = lines.groupBy("line").agg(shared.alias("shared"), F.min(F.struct("doc_id", "line_no")).alias("first")) \
        .where(F.col("shared") >= min_sites * (1 - CLOSE))
    sure = F.col("shared") > min_sites * (1 + CLOSE)
    exact = lines.join(counted.where(~sure).select("line"), "line", "left_semi") \
        .groupBy("line").agg(F.least(F.count_distinct("site"), F.count_distinct("copy")).alias("exact")) \
        .where(F.col("exact") >= min_sites)
    return counted.where(sure).select("line", "first") \
        .unionByName(counted.where(~sure).join(exact, "line", "left_semi").select("line", "first"))


def remove_boilerplate(df: DataFrame, text: str = "text", doc_id: str = "doc_id", site: str = "source",
                       min_sites: int = MIN_SITES, removed: str = "removed_lines") -> DataFrame:
    """``df`` without its boilerplate lines, and the number of lines taken from each document.

    Each such line stays where it stands first, by document id, so nothing is lost from the
    corpus. Blank lines stay. Null and empty texts are returned as they are; rows without a
    site count for no site. Rows with equal ids lose the same line numbers.
    """
    spark = df.sparkSession
    path = work_path(spark, "text-lines")
    _lines(df, text, doc_id, site).write.parquet(path)
    lines = spark.read.parquet(path)
    found = work_path(spark, "boilerplate-lines")
    boilerplate_lines(lines, min_sites).write.parquet(found)
    dropped = lines.select("doc_id", "line_no", "line").join(spark.read.parquet(found), "line") \
        .where(F.struct("doc_id", "line_no") != F.col("first")) \
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped")).withColumnRenamed("doc_id", "_doc")
    left = F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_dropped", i))
    joined = df.join(dropped, F.col(doc_id) == F.col("_doc"), "left")
    kept = [F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")).alias(c)
            if c == text else F.col(f"`{c}`") for c in df.columns if c != removed]
    return joined.select(*kept, F.coalesce(F.size("_dropped"), F.lit(0)).alias(removed))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten sites or more share.

    Columns ``doc_id, text, source, removed_lines``.
    """
    return remove_boilerplate(documents(spark, tables_dir).select("doc_id", "text", "source"))
