"""Jobs over the daily full inventories: their history, and events with the inventory of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lines import extract_key_value
from ..schemas import EVENT_COLUMNS
from ..session import work_path
from ..sources.lines import read_written
from ..streaming import jobs as J
from .streams import topic_stream
from .tables import table


def delivery_days(inventory: DataFrame) -> DataFrame:
    """One row per delivery: ``as_of``, its ``number`` in time order, and ``next_as_of`` (null for the latest)."""
    by_day = Window.orderBy("as_of")  # one row per day on which anything was delivered
    return inventory.select("as_of").distinct().select(
        "as_of", F.row_number().over(by_day).alias("number"), F.lead("as_of").over(by_day).alias("next_as_of"))


def inventory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each asset's inventory line held: ``key, val, valid_from, valid_to``.

    One row per run of successive deliveries that hold the line. ``valid_to`` is the first delivery
    without it, null if the latest one still has it. Days without a delivery break no run.
    """
    inventory = table(spark, tables_dir, "inventory_days")
    held = extract_key_value(inventory, keep=["as_of"]).join(F.broadcast(delivery_days(inventory)), "as_of")
    # A line's deliveries in order: number minus place is the same all through a run without gaps.
    days = held.groupBy("key", "val").agg(
        F.sort_array(F.collect_set(F.struct("number", "as_of", "next_as_of"))).alias("days"))
    placed = days.select("key", "val", F.posexplode("days").alias("place", "day"))
    return (placed.groupBy("key", "val", (F.col("day.number") - F.col("place")).alias("run"))
            .agg(F.min("day.as_of").alias("valid_from"), F.max("day").alias("last"))
            .select("key", "val", "valid_from", F.col("last.next_as_of").alias("valid_to")))


def inventory_lists(inventory: DataFrame) -> DataFrame:
    """Each delivery's distinct lines per asset, sorted: ``as_of, key, inventory``."""
    return (extract_key_value(inventory, keep=["as_of"]).groupBy("as_of", "key")
            .agg(F.sort_array(F.collect_set("val")).alias("inventory")))


def enrich_events_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable event with the inventory lines its asset had on the event's day.

    The lists are written once, by delivery, so that each micro-batch reads only those of its own days.
    """
    out = work_path(spark, "events-as-of")
    inventory = table(spark, tables_dir, "inventory_days")
    inventory_lists(inventory).hint("rebalance", F.col("as_of")).write.partitionBy("as_of").parquet(out + "/inventory")
    lists = read_written(spark, out + "/inventory", "key string, inventory array<string>, as_of date")
    J.run_to_completion(J.start_as_of_enrichment(
        topic_stream(spark, tables_dir), lists, delivery_days(inventory), out + "/events", out + "/checkpoint",
        out + "/quarantine"))
    return read_written(spark, out + "/events", "partition int, offset long, host_key string, timestamp timestamp, "
                        f"{EVENT_COLUMNS}, inventory array<string>")


#: Jobs runnable by name from the command line (``spindle report <name>``).
REPORTS = (
    "inventory_history",
    "enrich_events_as_of",
)
