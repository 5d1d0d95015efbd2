"""Batch enrichment of scan lines with the asset inventory, and its diagnostics.

The enrichment writes one row per valid inventory (lookup) line:
``key, [all main values with that key, sorted],lookup value``. The diagnostic
jobs explain what the enrichment keeps, drops and repeats, and how large its
rows get, without building the per-key lists themselves.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import lines as L
from ..operators.joins import cogroup, lookup_join_nested, lookup_join_pairs, render_enriched
from ..operators.lines import drop_headers, extract_key_value, line_status, rejected_lines, with_line_fields
from ..session import work_path
from ..sources.delivered import read_delivered_lines
from ..sources.lines import read_lines, read_text_rows, read_written, write_parquet, write_text_lines
from ..schemas import ROW_SCHEMA
from .tables import lookup_kv, lookup_lines, main_kv, main_lines

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------
# The enrichment job
# --------------------------------------------------------------------------

def enriched_rows(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """``row``: the rendered enrichment of parsed main and lookup lines.

    Both inputs carry ``key`` and ``val``. The column is non-nullable: every
    part of a rendered row comes from a valid line, which always has a key and
    a value.
    """
    joined = lookup_join_nested(main.select("key", "val"), lookup.select("key", "val"))
    row = render_enriched(F.coalesce(F.col("key"), F.lit("")), F.col("main_vals"),
                          F.coalesce(F.col("val"), F.lit("")))
    return joined.select(row.alias("row"))


def rejected_report(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rejected lines of both inputs: ``input, path, line_no, value, fields``."""
    return (rejected_lines(main).select(F.lit("main").alias("input"), "path", "line_no", "value", "fields")
            .unionByName(rejected_lines(lookup).select(F.lit("lookup").alias("input"), "path", "line_no",
                                                       "value", "fields")))


def enrich_files(spark: SparkSession, main: str, lookup: str, output: str, *, fmt: str = "parquet",
                 input_format: str = "parquet", rejects: str | None = None,
                 mode: str = "errorifexists") -> str:
    """Run the enrichment from ``main`` and ``lookup`` locations into ``output``.

    ``fmt`` is ``parquet`` (one non-null string column ``row``) or ``text``
    (one LF-terminated line per row). Rejected lines never stop the job: when
    ``rejects`` is given they are written there with their file and line, and
    counted in the log.

    Each row carries every scan value of its key, so one hot key makes one very
    large row; :func:`enriched_row_sizes` tells their sizes beforehand.
    """
    if not output:
        raise ValueError("an output location is required")
    main_df = read_lines(spark, main, input_format)
    lookup_df = read_lines(spark, lookup, input_format)
    main_kv_df = extract_key_value(main_df, keep=["path"])
    lookup_kv_df = extract_key_value(lookup_df, keep=["path"])
    rows = enriched_rows(main_kv_df, lookup_kv_df)
    if fmt == "parquet":
        write_parquet(rows, output, mode)
    elif fmt == "text":
        write_text_lines(rows, output, "row", mode)
    else:
        raise ValueError(f"unknown output format {fmt!r}")
    if rejects:
        bad = rejected_report(main_df, lookup_df)
        write_parquet(bad, rejects, mode)
        log.warning("rejected %d lines, listed in %s", spark.read.schema(bad.schema).parquet(rejects).count(), rejects)
    return output


def ingest_files(spark: SparkSession, root: str, output: str, name_glob: str = "*.txt") -> DataFrame:
    """Read delivered text files under ``root`` into ``path, key, val``, one row per valid line.

    Any file name and any line ends will do. The lines are read and parsed once, and written to ``output``: rejected
    ones, with their file, go to the folder ``rejected=true``.
    """
    lines = with_line_fields(drop_headers(read_delivered_lines(spark, root, name_glob)))
    rejected = F.col("fields") <= L.VALUE_WIDTH
    (lines.select("path", F.when(~rejected, F.col("key")).alias("key"), F.when(~rejected, F.col("val")).alias("val"),
                  F.when(rejected, F.col("value")).alias("line"), rejected.alias("rejected"))
     .write.partitionBy("rejected").parquet(output))
    written = read_written(spark, output, "path string, key string, val string, line string, rejected boolean")
    return written.where("not rejected").select("path", "key", "val")


def enrich_main_with_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment written as Parquet, read back as ``row``."""
    out = work_path(spark, "enriched")
    enrich_files(spark, f"{tables_dir}/main_text.parquet", f"{tables_dir}/lookup_text.parquet",
                 out + "/rows", rejects=out + "/rejected")
    return spark.read.schema(ROW_SCHEMA).parquet(out + "/rows")


def enrich_main_with_lookup_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment written as text lines, read back as ``row``."""
    out = work_path(spark, "enriched-text")
    enrich_files(spark, f"{tables_dir}/main_text.parquet", f"{tables_dir}/lookup_text.parquet",
                 out + "/rows", fmt="text")
    return read_text_rows(spark, out + "/rows")


# --------------------------------------------------------------------------
# Parsing steps as queries
# --------------------------------------------------------------------------

def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan lines without headers: ``path, line_no, value``."""
    return drop_headers(main_lines(spark, tables_dir))


def split_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid scan lines as ``path, line_no, key, val``."""
    return main_kv(spark, tables_dir)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of both inputs, written to a quarantine table and read back."""
    out = work_path(spark, "quarantine")
    write_parquet(rejected_report(main_lines(spark, tables_dir), lookup_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def line_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: ``lines, headers, rejected, valid, blank``."""
    both = (main_lines(spark, tables_dir).select(F.lit("main").alias("input"), "path", "value")
            .unionByName(lookup_lines(spark, tables_dir).select(F.lit("lookup").alias("input"), "path", "value")))
    status = line_status("value")
    return (both.select("input", "path", status.alias("status"), (F.col("value") == "").alias("blank"))
            .groupBy("input", "path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("status") == "header").alias("headers"),
                 F.count_if(F.col("status") == "rejected").alias("rejected"),
                 F.count_if(F.col("status") == "valid").alias("valid"),
                 F.count_if(F.col("blank")).alias("blank")))


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------

def cogroup_main_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, main_vals, lookup_vals`` for every key of either input."""
    return cogroup(main_kv(spark, tables_dir), lookup_kv(spark, tables_dir))


def lookup_join_nested_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid lookup line with the sorted list of main values for its key."""
    lk = lookup_kv(spark, tables_dir).select(
        F.col("path").alias("lookup_path"), F.col("line_no").alias("lookup_line_no"), "key",
        F.col("val").alias("lookup_val"))
    return (lookup_join_nested(main_kv(spark, tables_dir).select("key", "val"), lk)
            .select("lookup_path", "lookup_line_no", "key", "main_vals", "lookup_val"))


def lookup_join_pair_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid lookup line and valid main line with the same key."""
    mk = main_kv(spark, tables_dir).select(
        F.col("path").alias("main_path"), F.col("line_no").alias("main_line_no"), "key",
        F.col("val").alias("main_val"))
    lk = lookup_kv(spark, tables_dir).select(
        F.col("path").alias("lookup_path"), F.col("line_no").alias("lookup_line_no"), "key",
        F.col("val").alias("lookup_val"))
    pairs = lookup_join_pairs(mk, lk, "key")
    return pairs.select("lookup_path", "lookup_line_no", "main_path", "main_line_no", "key", "main_val",
                        "lookup_val")


# --------------------------------------------------------------------------
# Diagnostics
# --------------------------------------------------------------------------

def _side_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, main_lines, lookup_lines`` over keys of either input (one shuffle)."""
    both = (main_kv(spark, tables_dir).select("key", F.lit(1).alias("m"), F.lit(0).alias("l"))
            .unionByName(lookup_kv(spark, tables_dir).select("key", F.lit(0).alias("m"), F.lit(1).alias("l"))))
    return both.groupBy("key").agg(F.sum("m").cast("bigint").alias("main_lines"),
                                   F.sum("l").cast("bigint").alias("lookup_lines"))


def enrichment_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, main_lines, lookup_lines, coverage`` (both / main_only / lookup_only)."""
    c = _side_counts(spark, tables_dir)
    coverage = (F.when((F.col("main_lines") > 0) & (F.col("lookup_lines") > 0), F.lit("both"))
                .when(F.col("main_lines") > 0, F.lit("main_only")).otherwise(F.lit("lookup_only")))
    return c.select("key", "main_lines", "lookup_lines", coverage.alias("coverage"))


def main_keys_without_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main keys no valid lookup line carries: ``key, main_lines, files``."""
    per_file = main_kv(spark, tables_dir).groupBy("key", "path").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_file.join(lookup_kv(spark, tables_dir).select("key"), "key", "left_anti")
    return orphans.groupBy("key").agg(F.sum("n").cast("bigint").alias("main_lines"),
                                      F.count(F.lit(1)).alias("files"))


def lookup_rows_without_main(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lookup lines whose key has no valid main line: ``path, line_no, key, val``."""
    main_keys = main_kv(spark, tables_dir).select("key").distinct()
    return lookup_kv(spark, tables_dir).join(main_keys, "key", "left_anti").select("path", "line_no", "key", "val")


def duplicate_main_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header scan line texts found on two or more rows: ``value, copies, files``."""
    per_file = drop_headers(main_lines(spark, tables_dir)).groupBy("value", "path").agg(F.count(F.lit(1)).alias("n"))
    return (per_file.groupBy("value").agg(F.sum("n").cast("bigint").alias("copies"),
                                          F.count(F.lit(1)).alias("files"))
            .where(F.col("copies") >= 2))


def hot_main_keys(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` keys by valid main lines: ``rank, key, main_lines, share``."""
    counts = main_kv(spark, tables_dir).groupBy("key").agg(F.count(F.lit(1)).alias("main_lines"))
    total = counts.agg(F.sum("main_lines").alias("total"))
    leaders = counts.orderBy(F.col("main_lines").desc(), F.col("key").asc()).limit(top)
    w = Window.orderBy(F.col("main_lines").desc(), F.col("key").asc())
    return (leaders.crossJoin(total)
            .select(F.row_number().over(w).alias("rank"), "key", "main_lines",
                    (F.col("main_lines") / F.col("total")).alias("share")))


def near_miss_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized keys reached from two or more raw spellings, with line counts."""
    counts = _side_counts(spark, tables_dir)
    return (counts.withColumn("norm_key", L.normalize_key("key"))
            .groupBy("norm_key")
            .agg(F.sort_array(F.collect_list("key")).alias("raw_keys"),
                 F.sum("main_lines").cast("bigint").alias("main_lines"),
                 F.sum("lookup_lines").cast("bigint").alias("lookup_lines"))
            .where(F.size("raw_keys") >= 2))


def lookup_key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with two or more valid lookup lines: ``key, lookup_lines, vals``."""
    per_val = lookup_kv(spark, tables_dir).groupBy("key", "val").agg(F.count(F.lit(1)).alias("n"))
    return (per_val.groupBy("key")
            .agg(F.sum("n").cast("bigint").alias("lookup_lines"), F.sort_array(F.collect_list("val")).alias("vals"))
            .where(F.col("lookup_lines") >= 2))


def enriched_row_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid lookup line: main list length and rendered row size in bytes.

    Main lines are counted and summed per key before anything is joined, so only
    one row per key and task is shuffled, also for a key with very many lines.
    """
    lk = lookup_kv(spark, tables_dir)
    sizes = (main_kv(spark, tables_dir).groupBy("key").agg(F.count(F.lit(1)).alias("main_count"),
                                 F.sum(F.octet_length("val")).alias("main_bytes")))
    n = F.coalesce(F.col("main_count"), F.lit(0))
    list_bytes = F.coalesce(F.col("main_bytes"), F.lit(0)) + F.greatest(n - 1, F.lit(0)) * 2
    row_bytes = F.octet_length("key") + 3 + list_bytes + 2 + F.octet_length("val")
    return (lk.join(sizes, "key", "left")
            .select("path", "line_no", "key", n.cast("bigint").alias("main_count"),
                    row_bytes.cast("bigint").alias("row_bytes")))


#: Jobs runnable by name from the command line (``spindle report <name>``).
REPORTS = (
    "drop_header_lines",
    "split_key_value",
    "line_validation_report",
    "cogroup_main_lookup",
    "lookup_join_nested_rows",
    "lookup_join_pair_rows",
    "enrichment_key_coverage",
    "main_keys_without_lookup",
    "lookup_rows_without_main",
    "duplicate_main_lines",
    "hot_main_keys",
    "near_miss_join_keys",
    "lookup_key_versions",
    "enriched_row_sizes",
)
