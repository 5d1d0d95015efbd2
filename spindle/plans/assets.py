"""Jobs that join the scan files, the inventory and the event topic by asset key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import iso_date
from ..operators.events import (
    INDICATOR_EVENT_TYPE, PREDICATE_FIELDS, decode_events, host_key, indicator_predicate, leading_field_may_equal,
    with_encoded_event)
from ..operators.indicators import match_rule_table
from ..session import work_path
from ..sources.lines import read_written
from ..sources.topic import write_topic
from .tables import lookup_kv, main_kv, table
from .topic import topic


def scan_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid scan lines as file events: ``path, line_no, key, seen_on`` and the five event fields.

    A scan line's value is ``file_name,file_md5,event_type,seen_on``; registry
    fields do not apply to files and are empty.
    """
    parts = F.split(F.col("val"), ",", -1)
    return main_kv(spark, tables_dir).select(
        "path", "line_no", "key",
        F.get(parts, 2).alias("event_type"), F.get(parts, 0).alias("action_file_name"),
        F.get(parts, 1).alias("action_file_md5"), F.lit("").alias("action_register_key_name"),
        F.lit("").alias("action_register_data"), F.get(parts, 3).alias("seen_on"))


def load_scans_into_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid scan line published to a topic table as a file event keyed by its asset.

    The messages are those an agent would send, so the stream filter finds files on disk too.
    Each keeps the ``path`` and ``line_no`` that it came from.
    """
    out = work_path(spark, "scan-topic")
    messages = with_encoded_event(scan_file_events(spark, tables_dir), "payload")
    write_topic(messages.select("path", "line_no", F.col("key").cast("binary").alias("key"),
                                F.col("payload").alias("value")), out)
    return read_written(spark, out, "path string, line_no long, key binary, value binary")


def scan_lines_matching_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan lines that an indicator rule matches, with the asset's inventory lines.

    Each scan line is tested as a file event of its own event type, with the
    rule semantics of the topic matcher. One row per scan line, rule and
    inventory line (inventory columns null when the asset has none).
    """
    scans = scan_file_events(spark, tables_dir)
    carried = ["path", "line_no", "key", "seen_on", "event_type", "action_file_name", "action_file_md5"]
    found = match_rule_table(scans, table(spark, tables_dir, "ioc_patterns"), ident=carried)
    inv = lookup_kv(spark, tables_dir).select("key", F.col("val").alias("lookup_val"))
    return found.join(inv, "key", "left").select(
        "path", "line_no", "key", "action_file_name", "action_file_md5", "event_type", "seen_on",
        "indicator_id", "lookup_val")


def asset_activity_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per asset key seen in the scans, the inventory or the topic.

    ``scan_lines`` and ``inventory_lines`` count valid lines; ``messages`` counts
    topic messages with that key (readable or not), ``matches`` the readable
    ones matching the indicator predicate, and ``last_message`` is the latest
    message time. Only payloads that can carry the indicator's event type are
    decoded. All sides meet in one shuffle.
    """
    zero = F.lit(0).cast("bigint")
    none_ts = F.lit(None).cast("timestamp")
    scans = main_kv(spark, tables_dir).select("key", F.lit(1).cast("bigint").alias("s"), zero.alias("i"),
                                              zero.alias("m"), zero.alias("x"), none_ts.alias("t"))
    inv = lookup_kv(spark, tables_dir).select("key", zero.alias("s"), F.lit(1).cast("bigint").alias("i"),
                                              zero.alias("m"), zero.alias("x"), none_ts.alias("t"))
    keyed = topic(spark, tables_dir).where(F.col("key").isNotNull())
    msgs = keyed.select(host_key("key").alias("key"), zero.alias("s"), zero.alias("i"),
                        F.lit(1).cast("bigint").alias("m"), zero.alias("x"), F.col("timestamp").alias("t"))
    candidates = keyed.where(leading_field_may_equal(INDICATOR_EVENT_TYPE))
    hits = (decode_events(candidates, "skip", ["key"], PREDICATE_FIELDS).where(indicator_predicate())
            .select(host_key("key").alias("key"), zero.alias("s"), zero.alias("i"), zero.alias("m"),
                    F.lit(1).cast("bigint").alias("x"), none_ts.alias("t")))
    return (scans.unionByName(inv).unionByName(msgs).unionByName(hits).groupBy("key")
            .agg(F.sum("s").alias("scan_lines"), F.sum("i").alias("inventory_lines"),
                 F.sum("m").alias("messages"), F.sum("x").alias("matches"), F.max("t").alias("last_message")))


def inventory_site_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets whose valid inventory lines name two or more sites.

    Each such line yields its own enrichment row, so these keys explain
    repeated rows. ``sites`` lists the distinct sites, sorted; ``lookup_lines``
    counts the key's valid inventory lines.
    """
    inv = lookup_kv(spark, tables_dir).select("key", F.get(F.split(F.col("val"), ",", -1), 1).alias("site"))
    per_site = inv.groupBy("key", "site").agg(F.count(F.lit(1)).alias("n"))
    return (per_site.groupBy("key")
            .agg(F.sort_array(F.collect_list("site")).alias("sites"), F.sum("n").cast("bigint").alias("lookup_lines"))
            .where(F.size("sites") >= 2))


def late_scan_observations(spark: SparkSession, tables_dir: str, max_lag_days: int = 7) -> DataFrame:
    """Scan lines observed more than ``max_lag_days`` before the day of their scan file.

    The file day is the ``scans/<day>/`` folder of the path; ``seen_on`` counts
    as a date when, without surrounding spaces and tabs, it reads
    ``yyyy-MM-dd``. Lines with either date missing are left out.
    """
    parts = F.split(F.col("val"), ",", -1)
    seen_text = F.regexp_replace(F.get(parts, 3), r"\A[ \t]+|[ \t]+\z", "")
    file_day = iso_date(F.regexp_extract(F.col("path"), r"(?:^|/)scans/([^/]+)/", 1))
    lines = main_kv(spark, tables_dir).select("path", "line_no", "key", file_day.alias("file_day"),
                                               iso_date(seen_text).alias("seen_on"))
    lag = F.datediff("file_day", "seen_on")
    return lines.where(lag > max_lag_days).select("path", "line_no", "key", "file_day", "seen_on",
                                                  lag.cast("int").alias("lag_days"))


def hash_first_seen_across_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest sighting of each non-empty file hash in the scan files and in the topic.

    ``first_scan_day`` is the least ``seen_on`` date among valid scan lines with
    the hash (lines whose ``seen_on`` is not a date still count in
    ``scan_lines``); ``first_message`` is the least timestamp among readable
    messages. ``first_source`` says which source saw the hash on an earlier UTC
    day: ``scan``, ``topic`` or ``both`` for the same day, and is null when no
    date is known (scan lines only, none with a readable date). Hashes compare
    exactly.
    """
    parts = F.split(F.col("val"), ",", -1)
    seen_text = F.regexp_replace(F.get(parts, 3), r"\A[ \t]+|[ \t]+\z", "")
    no_ts = F.lit(None).cast("timestamp")
    no_day = F.lit(None).cast("date")
    zero = F.lit(0).cast("bigint")
    scans = (main_kv(spark, tables_dir)
             .select(F.get(parts, 1).alias("file_md5"), iso_date(seen_text).alias("d"))
             .where(F.col("file_md5") != "")
             .select("file_md5", F.lit(1).cast("bigint").alias("s"), F.col("d"), zero.alias("m"), no_ts.alias("t")))
    msgs = (decode_events(topic(spark, tables_dir), "skip", ["timestamp"], ["action_file_md5"])
            .where(F.col("action_file_md5") != "")
            .select(F.col("action_file_md5").alias("file_md5"), zero.alias("s"), no_day.alias("d"),
                    F.lit(1).cast("bigint").alias("m"), F.col("timestamp").alias("t")))
    both = scans.unionByName(msgs).groupBy("file_md5").agg(
        F.sum("s").alias("scan_lines"), F.min("d").alias("first_scan_day"),
        F.sum("m").alias("messages"), F.min("t").alias("first_message"))
    topic_day = F.date_from_unix_date(F.floor(F.unix_micros("first_message") / F.lit(86_400_000_000)).cast("int"))
    first = (F.when(F.col("first_message").isNull(), F.when(F.col("first_scan_day").isNotNull(), F.lit("scan")))
             .when(F.col("first_scan_day").isNull(), F.lit("topic"))
             .when(F.col("first_scan_day") < topic_day, F.lit("scan"))
             .when(F.col("first_scan_day") > topic_day, F.lit("topic"))
             .otherwise(F.lit("both")))
    return both.select("file_md5", "scan_lines", "first_scan_day", "messages", "first_message",
                       first.alias("first_source"))


#: Jobs runnable by name from the command line (``spindle report <name>``).
REPORTS = (
    "load_scans_into_topic",
    "scan_lines_matching_indicators",
    "asset_activity_overview",
    "inventory_site_moves",
    "late_scan_observations",
    "hash_first_seen_across_sources",
)
