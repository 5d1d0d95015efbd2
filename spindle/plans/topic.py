"""Batch jobs over the endpoint-action topic read as a table.

Every job decodes payloads with the same rule: exactly five strings, each a
zigzag varint byte length and UTF-8 bytes, nothing left over. Unreadable
messages are skipped unless a job is about them. Only the columns a job needs
are carried through the decoder.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.codec import STATUS
from ..operators import profiles as P
from ..operators.events import DEFAULT_QUERY, PREDICATE_FIELDS, apply_sql, assign_windows, decode_events, host_key
from ..operators.events import indicator_near_misses as near_misses
from ..operators.events import match_indicators as matching
from ..operators.events import time_key, with_encoded_event
from ..operators.events import INDICATOR_EVENT_TYPE, leading_field_may_equal
from ..operators.indicators import match_rule_table
from ..operators.positions import position_code, position_offset, position_partition
from ..operators.ranking import top_k
from ..operators.sequence import max_before
from ..schemas import EVENT_COLUMNS, EVENT_FIELDS
from ..session import work_path
from ..sources.lines import read_written
from ..sources.topic import TOPIC_COLUMNS, read_topic, read_topic_ranges, write_topic
from .tables import lookup_kv, table, table_path

#: Columns of an output topic that tells where each message came from.
FILTERED_COLUMNS = "source_partition int, source_offset long, key binary, value binary"


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action topic as a table, with Kafka's columns."""
    return read_topic(spark, table_path(tables_dir, "action_topic"))


def events(spark: SparkSession, tables_dir: str, keep: list[str] | None = None, on_error: str = "skip",
           fields: list[str] | None = None) -> DataFrame:
    """Decoded readable events with the ``keep`` topic columns and the ``fields`` decoded (default all)."""
    return decode_events(topic(spark, tables_dir), on_error, keep, fields)


def indicator_candidates(spark: SparkSession, tables_dir: str, keep: list[str] | None = None,
                         fields: list[str] | None = None) -> DataFrame:
    """Decoded readable events that can match the indicator predicate's event type.

    Payloads whose first field cannot be the indicator's event type are dropped
    on the JVM before the decoder sees them; the result, once the predicate is
    applied, is the same as over all events.
    """
    raw = topic(spark, tables_dir).where(leading_field_may_equal(INDICATOR_EVENT_TYPE))
    return decode_events(raw, "skip", keep, fields)


# --------------------------------------------------------------------------
# Decoding, encoding, keys and windows
# --------------------------------------------------------------------------

def decode_event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable messages as ``partition, offset`` and the five fields.

    One decoding pass writes every message under ``readable=true`` or
    ``readable=false``; unreadable ones are thereby set aside with their
    partition, offset and reason.
    """
    out = work_path(spark, "decoded")
    (events(spark, tables_dir, ["partition", "offset"], on_error="keep")
     .withColumn("readable", F.col(STATUS).isNull())
     .write.partitionBy("readable").parquet(out))
    return read_written(spark, out + "/readable=true", f"partition int, offset long, {EVENT_COLUMNS}")


def unreadable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, offset, host_key, value, reason`` for undecodable payloads."""
    decoded = events(spark, tables_dir, ["partition", "offset", "key", "value"], on_error="keep", fields=[])
    return decoded.where(F.col(STATUS).isNotNull()).select(
        "partition", "offset", host_key("key").alias("host_key"), "value", F.col(STATUS).alias("reason"))


def corrupt_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable messages written to a quarantine table and read back."""
    out = work_path(spark, "quarantine")
    unreadable_messages(spark, tables_dir).write.parquet(out)
    return read_written(spark, out, "partition int, offset long, host_key string, value binary, reason string")


def decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode in strict mode: the first unreadable payload fails the job."""
    return events(spark, tables_dir, ["partition", "offset"], on_error="fail").select(
        "partition", "offset", *EVENT_FIELDS)


def decode_strict_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show that a strict decode stops at unreadable payloads and passes readable ones unchanged.

    The whole topic is decoded strictly first. That run has to fail if any payload is unreadable, and
    to succeed otherwise; anything else is an error. The result is a strict decode of the readable messages.
    """
    has_unreadable = bool(unreadable_messages(spark, tables_dir).take(1))
    try:
        decode_strict(spark, tables_dir).write.format("noop").mode("overwrite").save()
        failed = False
    except PySparkException as e:
        if "unreadable payload" not in str(e):
            raise
        failed = True
    if failed != has_unreadable:
        raise RuntimeError(f"strict decode {'failed' if failed else 'passed'}; unreadable payloads: {has_unreadable}")
    readable = events(spark, tables_dir, TOPIC_COLUMNS, on_error="keep", fields=[]).where(F.col(STATUS).isNull())
    return decode_events(readable.select(*TOPIC_COLUMNS), "fail", ["partition", "offset"]).select(
        "partition", "offset", *EVENT_FIELDS)


def encode_event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable messages re-encoded: ``partition, offset, payload``."""
    return with_encoded_event(events(spark, tables_dir), "payload").select("partition", "offset", "payload")


def time_keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a value, keyed by their own time in epoch milliseconds."""
    return (topic(spark, tables_dir).where(F.col("value").isNotNull())
            .select("partition", "offset", time_key("timestamp").alias("out_key"), "value"))


def assign_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its 5-second tumbling window."""
    return (assign_windows(topic(spark, tables_dir).select("partition", "offset", "timestamp"))
            .select("partition", "offset", "timestamp", "window_start", "window_end"))


# --------------------------------------------------------------------------
# Filtering
# --------------------------------------------------------------------------

def sql_over_event_view(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """A SQL text over the decoded events bound to PCOLLECTION.

    The default text is the indicator predicate, so payloads that cannot carry
    its event type are dropped before decoding; any other text sees every
    readable event.
    """
    if query == DEFAULT_QUERY:
        return apply_sql(indicator_candidates(spark, tables_dir, keep=[]), query)
    return apply_sql(events(spark, tables_dir, keep=[]), query)


def match_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable messages matching the indicator predicate, with partition and offset."""
    return matching(indicator_candidates(spark, tables_dir)).select("partition", "offset", *EVENT_FIELDS)


def indicator_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the exact indicator test misses only by case, spaces or zeros."""
    return near_misses(events(spark, tables_dir, fields=PREDICATE_FIELDS)).select(
        "partition", "offset", "event_type", "action_file_name", "action_file_md5")


def filtered_messages(df: DataFrame, reencode: bool = True) -> DataFrame:
    """Indicator matches as output messages keyed by their own time.

    ``df`` holds decoded events with ``partition, offset, timestamp`` (and
    ``value`` when ``reencode`` is False, to publish the original bytes).
    """
    m = matching(df)
    if reencode:
        m = with_encoded_event(m.drop("value") if "value" in m.columns else m, "value")
    return m.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                    time_key("timestamp").alias("key"), "value")


def filter_indicator_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-shot indicator filter, keyed by message time, written to an output topic table."""
    out = work_path(spark, "filtered-topic")
    msgs = filtered_messages(indicator_candidates(spark, tables_dir, ["partition", "offset", "timestamp"]))
    write_topic(msgs, out)
    return read_written(spark, out, FILTERED_COLUMNS)


def full_offset_ranges(spark: SparkSession, tables_dir: str) -> dict[int, tuple[int, int]]:
    """``{partition: (first offset, last offset + 1)}`` -- one small row per partition."""
    rows = (topic(spark, tables_dir).groupBy("partition")
            .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())
    return {r["partition"]: (r["lo"], r["hi"] + 1) for r in rows}


def replay_ranges(spark: SparkSession, location: str, ranges: dict[int, tuple[int, int]], output: str) -> DataFrame:
    """Re-run the indicator filter over offset ranges into an output topic table."""
    part = read_topic_ranges(spark, location, ranges).where(leading_field_may_equal(INDICATOR_EVENT_TYPE))
    decoded = decode_events(part, "skip", ["partition", "offset", "timestamp", "value"], PREDICATE_FIELDS)
    write_topic(filtered_messages(decoded, reencode=False), output)
    return read_written(spark, output, FILTERED_COLUMNS)


def replay_offset_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay job over ranges that cover every offset of every partition."""
    return replay_ranges(spark, table_path(tables_dir, "action_topic"), full_offset_ranges(spark, tables_dir),
                         work_path(spark, "replayed-topic"))


# --------------------------------------------------------------------------
# Profiles and summaries
# --------------------------------------------------------------------------

def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: counts, offset range and gaps, time range, unreadable payloads."""
    d = events(spark, tables_dir, ["partition", "offset", "timestamp"], on_error="keep", fields=[])
    return (d.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp"),
                 F.count_if(F.col(STATUS).isNotNull()).alias("unreadable"))
            .select("partition", "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
                    "min_timestamp", "max_timestamp", "unreadable"))


def event_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event field: empty values, longest value in bytes, exact distinct values."""
    return P.field_profile(events(spark, tables_dir, keep=[]))


def top_file_names_by_type(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty file names per event type."""
    return P.top_names_per_type(events(spark, tables_dir, keep=[], fields=["event_type", "action_file_name"]), k)


def message_key_skew(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest message keys with their share of all messages."""
    counts = topic(spark, tables_dir).groupBy(host_key("key").alias("host_key")).agg(
        F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages").alias("_total"))
    ranked = top_k(counts, [F.col("messages").desc(), F.col("host_key").asc_nulls_last()], k)
    return ranked.crossJoin(total).select("rank", "host_key", "messages",
                                          (F.col("messages") / F.col("_total")).alias("share"))


def payload_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile payload size per event type (approximate)."""
    d = events(spark, tables_dir, keep=["value"], fields=["event_type"])
    q = F.percentile_approx(F.octet_length("value"), [0.5, 0.99], accuracy)
    return (d.groupBy("event_type").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("event_type", "messages", F.col("_q")[0].cast("bigint").alias("p50_bytes"),
                    F.col("_q")[1].cast("bigint").alias("p99_bytes")))


def approx_distinct_md5_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and a HyperLogLog estimate of distinct non-empty hashes per event type."""
    return P.distinct_hashes_by_type(events(spark, tables_dir, keep=[], fields=["event_type", "action_file_md5"]))


def approx_host_prevalence_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and an estimate of distinct sending assets per non-empty file name."""
    return P.host_prevalence_by_file(events(spark, tables_dir, keep=["key"], fields=["action_file_name"]), "key")


# --------------------------------------------------------------------------
# File hashes and hosts
# --------------------------------------------------------------------------

def rare_file_hashes(spark: SparkSession, tables_dir: str, max_hosts: int = 2) -> DataFrame:
    """Non-empty hashes seen under at most ``max_hosts`` distinct message keys."""
    return P.rare_hashes(events(spark, tables_dir, ["key", "timestamp"], fields=["action_file_md5"]), "key", max_hosts)


def first_seen_file_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, where and from which asset each non-empty hash was first seen."""
    return P.first_seen_hashes(events(spark, tables_dir, ["partition", "offset", "key", "timestamp"],
                                      fields=["action_file_md5"]))


def matches_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator matches per sending asset, with first and last time seen."""
    return P.matches_by_host(indicator_candidates(spark, tables_dir, ["key", "timestamp"], PREDICATE_FIELDS))


def enrich_matches_with_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indicator match joined to the inventory lines of its message key."""
    m = matching(indicator_candidates(spark, tables_dir, ["partition", "offset", "key"], PREDICATE_FIELDS))
    m = m.select("partition", "offset", host_key("key").alias("host_key"), "action_file_name", "action_file_md5")
    inv = lookup_kv(spark, tables_dir).select(F.col("key").alias("host_key"), F.col("val").alias("lookup_val"))
    # Messages without a key can match nothing; joined, they would all meet in one task.
    joined = m.where("host_key is not null").join(inv, "host_key", "left")
    keyless = m.where("host_key is null").withColumn("lookup_val", F.lit(None).cast("string"))
    return joined.unionByName(keyless).select(
        "partition", "offset", "host_key", "action_file_name", "action_file_md5", "lookup_val")


# --------------------------------------------------------------------------
# Indicator rule table
# --------------------------------------------------------------------------

def ioc_table_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, offset, indicator_id`` for every event and matching rule."""
    return match_rule_table(events(spark, tables_dir), table(spark, tables_dir, "ioc_patterns"))


def active_rule_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per event that rules in force at its time match.

    A rule is in force from ``added_at`` until its ``expires_at``, if it has one. Redeliveries
    (same key, value and time) are one event, told by its first copy's position. Returns
    ``partition, offset, timestamp, severity, indicator_ids``.
    """
    rules = table(spark, tables_dir, "ioc_patterns")
    terms = rules.select("indicator_id", "added_at").join(table(spark, tables_dir, "ioc_rule_terms"), "indicator_id", "left")
    found = events(spark, tables_dir, ["partition", "offset", "key", "value", "timestamp"]) \
        .withColumn("record", F.sha2("value", 256)).drop("value")
    hits = match_rule_table(found, rules, ["partition", "offset", "key", "record", "timestamp"]).join(terms, "indicator_id") \
        .where((F.col("added_at") <= F.col("timestamp"))
               & (F.col("expires_at").isNull() | (F.col("timestamp") < F.col("expires_at"))))
    return hits.groupBy("key", "record", "timestamp").agg(
        F.min(F.struct("partition", "offset")).alias("first"), F.max("severity").alias("severity"),
        F.sort_array(F.collect_set("indicator_id")).alias("indicator_ids")) \
        .select("first.partition", "first.offset", "timestamp", "severity", "indicator_ids")


def ioc_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: hits, distinct assets and first hit; rules without hits included."""
    rules = table(spark, tables_dir, "ioc_patterns")
    hits = match_rule_table(events(spark, tables_dir, ["partition", "offset", "key", "timestamp"]), rules,
                            ident=["partition", "offset", "key", "timestamp"])
    return P.rule_hit_counts(hits, rules)


# --------------------------------------------------------------------------
# Delivery
# --------------------------------------------------------------------------

def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (key, value, timestamp): its first copy and the copy count."""
    return (topic(spark, tables_dir).groupBy("key", "value", "timestamp")
            .agg(F.min(position_code()).alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(position_partition("_first").alias("partition"), position_offset("_first").alias("offset"),
                    "copies"))


def late_messages(spark: SparkSession, tables_dir: str, size_us: int = 5_000_000,
                  chunk: int = 1_000_000) -> DataFrame:
    """Messages more than one window behind the latest earlier message of their partition."""
    t = topic(spark, tables_dir).select("partition", "offset", "timestamp")
    scanned = max_before(t.withColumn("_us", F.unix_micros("timestamp")), "_us", chunk=chunk)
    lag = F.col("max_before") - F.col("_us")
    return scanned.where(lag > size_us).select("partition", "offset", "timestamp", lag.alias("lag_us"))


def events_per_window_by_type_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable events per 5-second window and event type, over the table."""
    return P.events_per_window(events(spark, tables_dir, ["timestamp"], fields=["event_type"]))


def matches_per_window_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator matches and distinct hosts per 5-second window, over the table."""
    return P.matches_per_window(indicator_candidates(spark, tables_dir, ["key", "timestamp"], PREDICATE_FIELDS))


def window_match_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second windows with two or more matches, over five times the trailing hour's average per window."""
    return P.match_spikes(indicator_candidates(spark, tables_dir, ["key", "value", "timestamp"], PREDICATE_FIELDS))


def host_match_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches completing two or more distinct matches from one asset within 10 minutes."""
    return P.host_bursts(indicator_candidates(spark, tables_dir, ["key", "value", "timestamp"], PREDICATE_FIELDS))


def registry_changes_after_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry changes on an asset within 10 minutes after an indicator match there."""
    return P.registry_changes_after_match(events(spark, tables_dir, ["partition", "offset", "key", "value", "timestamp"]))


#: Jobs runnable by name from the command line (``spindle report <name>``).
REPORTS = (
    "decode_event_payloads",
    "corrupt_payload_quarantine",
    "time_keyed_messages",
    "assign_event_windows",
    "match_indicators",
    "indicator_near_misses",
    "topic_partition_summary",
    "event_field_profile",
    "top_file_names_by_type",
    "message_key_skew",
    "payload_size_quantiles",
    "approx_distinct_md5_by_type",
    "approx_host_prevalence_by_file",
    "rare_file_hashes",
    "first_seen_file_hashes",
    "matches_per_host",
    "enrich_matches_with_lookup",
    "ioc_table_matches",
    "ioc_hit_counts",
    "dedupe_redelivered_messages",
    "late_messages",
    "events_per_window_by_type_batch",
    "matches_per_window_batch",
    "window_match_spikes",
    "host_match_bursts",
    "registry_changes_after_match",
)
