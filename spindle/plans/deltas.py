"""What changes in the enrichment from one scan delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lines import iso_date
from ..operators.joins import render_enriched
from ..operators.lines import extract_key_value
from .tables import main_kv, table


def enrichment_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment rows that appear, disappear or change between successive days of scan files.

    Each day's run joins its scan lines with the latest inventory delivered by then. The lines of
    each key are first compared by count and checksum, which need no list; rows are built only
    for keys whose lines differ. Files outside a ``scans/<day>/`` folder belong to no run. Returns
    ``day, key, change, rows``.
    """
    day_of_path = iso_date(F.regexp_extract("path", r"^scans/([^/]+)/", 1))
    main = main_kv(spark, tables_dir).select(
        day_of_path.alias("day"), "key", "val").where("day is not null")
    inventory = extract_key_value(table(spark, tables_dir, "inventory_days"), keep=["as_of"])
    days = table(spark, tables_dir, "main_text").select(
        day_of_path.alias("day")).where("day is not null").distinct()
    delivered = table(spark, tables_dir, "inventory_days").select("as_of").distinct()
    # One row a day: its number among the runs, and the inventory in force.
    runs = days.join(delivered, F.col("as_of") <= F.col("day"), "left").groupBy("day").agg(F.max("as_of").alias("as_of")) \
        .withColumn("run", F.row_number().over(Window.orderBy("day")))

    def sums(lines: DataFrame, by: str, name: str) -> DataFrame:
        checksum = F.sum(F.xxhash64("val").cast("decimal(38,0)"))
        return lines.groupBy(by, "key").agg(F.struct(F.count("*").alias("n"), checksum.alias("sum")).alias(name))

    state = sums(inventory, "as_of", "inv").join(F.broadcast(runs), "as_of") \
        .join(sums(main, "day", "main"), ["day", "key"], "left").select("run", "key", "inv", "main")
    now, before = state.alias("now"), state.withColumn("run", F.col("run") + 1).alias("before")
    last = runs.agg(F.max("run").alias("last"))
    same = F.col("now.inv").eqNullSafe(F.col("before.inv")) & F.col("now.main").eqNullSafe(F.col("before.main"))
    differing = now.join(before, ["run", "key"], "full").where(~same).select("run", "key") \
        .join(F.broadcast(last), F.col("run").between(2, F.col("last"))).select("run", "key")

    # The rows of both runs of each differing key.
    sides = differing.select("key", F.col("run").alias("to"), F.explode(F.array("run", F.col("run") - 1)).alias("run")) \
        .join(F.broadcast(runs), "run")
    needed = sides.select("day", "as_of", "key").distinct()
    lists = main.join(needed, ["day", "key"], "left_semi").groupBy("day", "key") \
        .agg(F.sort_array(F.collect_list("val")).alias("vals"))
    vals = F.coalesce("vals", F.array().cast("array<string>"))
    rows = inventory.join(needed, ["as_of", "key"]).join(lists, ["day", "key"], "left") \
        .groupBy("day", "key").agg(F.sort_array(F.collect_list(render_enriched(F.col("key"), vals, F.col("val")))).alias("rows"))
    none = F.array().cast("array<string>")
    new, old = F.col("run") == F.col("to"), F.col("run") != F.col("to")
    compared = sides.join(rows, ["day", "key"], "left").groupBy("to", "key").agg(
        F.max(F.when(new, F.col("day"))).alias("day"),
        F.coalesce(F.max(F.when(new, F.col("rows"))), none).alias("rows"),
        F.coalesce(F.max(F.when(old, F.col("rows"))), none).alias("previous"))
    change = F.when(F.size("previous") == 0, "appeared").when(F.size("rows") == 0, "disappeared").otherwise("changed")
    return compared.where(~F.col("rows").eqNullSafe(F.col("previous"))).select("day", "key", change.alias("change"), "rows")
