"""The streaming indicator filter, topic landing and running summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.codec import STATUS
from ..operators.events import (
    DEFAULT_QUERY, INDICATOR_EVENT_TYPE, PREDICATE_FIELDS, WINDOW, apply_sql, assign_windows, check_event_columns,
    decode_events, encode_messages, host_key, indicator_predicate, leading_field_may_equal, time_key)
from ..operators.indicators import match_rule_table
from ..operators.positions import position_code
from ..operators.profiles import rule_totals
from ..schemas import EVENT_FIELDS
from .upserts import merge_batch, merger


def utc_day(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _start_merging(changes: DataFrame, table: str, keys: list[str], checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    """Merge each micro-batch's changed rows of a running aggregate into ``table``."""
    w = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(merger(table, keys)), trigger).start()


def start_quarantine(source: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Stream unreadable messages (``partition, offset, host_key, value, reason``) to Parquet."""
    bad = (decode_events(source, "keep", ["partition", "offset", "key", "value"], fields=[])
           .where(F.col(STATUS).isNotNull())
           .select("partition", "offset", host_key("key").alias("host_key"), "value",
                   F.col(STATUS).alias("reason")))
    w = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).start(output)


def _decoded_once(source: DataFrame) -> DataFrame:
    """All messages decoded, for :func:`_start_batches`; only unreadable ones still carry their payload."""
    decoded = decode_events(source, "keep", ["partition", "offset", "key", "value", "timestamp"])
    return decoded.withColumn("value", F.when(F.col(STATUS).isNotNull(), F.col("value")))


def _start_batches(decoded: DataFrame, publish, quarantine: str | None, checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    """Read and decode each micro-batch once, then write its two parts.

    Unreadable messages go to ``quarantine``, under ``batch=<id>``; ``publish(readable, batch_id)`` writes the
    others. Both must replace what an earlier try of the same batch left. The batch is kept in memory, or
    on disk, until both are done.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if quarantine:
                bad = batch.where(F.col(STATUS).isNotNull()).select(
                    "partition", "offset", host_key("key").alias("host_key"), "value", F.col(STATUS).alias("reason"))
                merge_batch(bad, batch_id, quarantine)
            publish(batch.where(F.col(STATUS).isNull()).drop(STATUS, "value"), batch_id)
        finally:
            batch.unpersist()

    w = decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return _trigger(w, trigger).start()


def _windowed(decoded: DataFrame, window: str, window_time: str | None) -> DataFrame:
    if window_time is None:
        decoded = decoded.withColumn("_processing_time", F.current_timestamp())
        return assign_windows(decoded, "_processing_time", window).drop("_processing_time")
    return assign_windows(decoded, window_time, window)


def filtered_stream(source: DataFrame, query: str = DEFAULT_QUERY, window: str = WINDOW,
                    window_time: str | None = None, key_time: str | None = None) -> DataFrame:
    """The filter's output messages (``key, value``) as a streaming DataFrame.

    Readable events get their tumbling window (on ``window_time``, or on the
    processing time when None) as ``window_start``/``window_end``, are bound to
    PCOLLECTION and filtered by ``query``. The query's output must keep the five
    event fields by name; this is checked here, before anything starts. Keys are
    processing-time milliseconds unless ``key_time`` names a time column.
    """
    if query == DEFAULT_QUERY:
        # The default query is the indicator predicate: payloads that cannot carry its event type
        # can be dropped before decoding. Any other SQL sees every readable event.
        source = source.where(leading_field_may_equal(INDICATOR_EVENT_TYPE))
    decoded = decode_events(source, "skip", ["partition", "offset", "timestamp"])
    selected = apply_sql(_windowed(decoded, window, window_time), query)
    check_event_columns(selected)
    key = time_key(key_time) if key_time else None
    return encode_messages(selected, key)


def _publish(messages: DataFrame, sink: str, output: str | None, servers: str | None, topic: str | None,
             batch_id: int) -> None:
    if sink == "kafka":
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        merge_batch(messages, batch_id, output)


def start_filter_stream(source: DataFrame, checkpoint: str, *, output: str | None = None,
                        sink: str = "parquet", servers: str | None = None, topic: str | None = None,
                        query: str = DEFAULT_QUERY, window: str = WINDOW, window_time: str | None = None,
                        key_time: str | None = None, quarantine: str | None = None,
                        trigger: dict | None = None, per_batch: bool | None = None,
                        output_mode: str = "append") -> list[StreamingQuery]:
    """Start the indicator filter: decode, window, filter, re-encode, publish.

    ``sink='kafka'`` publishes to ``topic`` on ``servers`` (at least once);
    ``sink='parquet'`` writes a file-backed output topic at ``output`` (exactly
    once). With ``quarantine`` given, unreadable messages are written there with
    their partition, offset and reason. Checkpoints live under ``checkpoint``.

    With ``per_batch`` one streaming query reads and decodes each micro-batch once. Matches and unreadable
    messages are kept in memory or on disk while both are written, under ``batch=<id>`` folders
    that a re-run of the batch replaces. This is the default where the indicator predicate is
    the query and unreadable messages are set aside, since few rows are left to keep then. Any other ``query`` is applied to the
    whole kept batch; it must look at one event at a time.

    Otherwise the query runs as Structured Streaming SQL (with ``output_mode``), and a quarantine as a
    second streaming query over the same source, which reads and decodes it again.
    """
    if sink not in ("kafka", "parquet"):
        raise ValueError(f"unknown sink {sink!r}")
    messages = filtered_stream(source, query, window, window_time, key_time)
    if per_batch is None:
        per_batch = quarantine is not None and query == DEFAULT_QUERY and output_mode == "append"
    if per_batch:
        decoded = _decoded_once(source)
        if query == DEFAULT_QUERY:
            decoded = decoded.where(F.col(STATUS).isNotNull() | indicator_predicate())
        key = time_key(key_time) if key_time else None

        def publish(readable: DataFrame, batch_id: int) -> None:
            selected = apply_sql(_windowed(readable.drop("key"), window, window_time), query)
            _publish(encode_messages(selected, key), sink, output, servers, topic, batch_id)

        return [_start_batches(decoded, publish, quarantine, checkpoint + "/batches", trigger)]

    w = messages.writeStream.option("checkpointLocation", checkpoint + "/output").outputMode(output_mode)
    if sink == "kafka":
        w = w.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        started = [_trigger(w, trigger).start()]
    else:
        started = [_trigger(w.format("parquet"), trigger).start(output)]
    if quarantine:
        started.append(start_quarantine(source, quarantine, checkpoint + "/quarantine", trigger))
    return started


def start_topic_copy(source: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream the topic unchanged, with the key as text, into Parquet."""
    rows = source.select(host_key("key").alias("key"), "value", "topic", "partition", "offset", "timestamp",
                         "timestampType")
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, trigger).start(output)


def _landed_columns(decoded: DataFrame) -> DataFrame:
    return decoded.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                          host_key("key").alias("host_key"), "timestamp",
                          utc_day("timestamp").alias("day"), *EVENT_FIELDS)


def landed_events(source: DataFrame) -> DataFrame:
    """Readable events with their source position, key as text and UTC day."""
    return _landed_columns(decode_events(source, "skip", ["partition", "offset", "key", "timestamp"]))


def start_landing(source: DataFrame, output: str, checkpoint: str, quarantine: str | None = None,
                  trigger: dict | None = None, per_batch: bool | None = None) -> list[StreamingQuery]:
    """Land decoded events as Parquet folders by UTC day; unreadable ones go to ``quarantine``.

    With ``per_batch``, the default where a quarantine is wanted, each micro-batch is read and decoded
    once and written under ``day=<d>/batch=<id>`` (the quarantine under ``batch=<id>``), replaced if the
    batch runs again. Otherwise the events go through Spark's file sink partitioned by day (exactly once
    through its log), and a quarantine through a second streaming query that reads the topic again. The two forms keep
    their progress apart: a landing that began with one must go on with it.
    """
    if per_batch is None:
        per_batch = quarantine is not None
    if per_batch:
        def publish(readable: DataFrame, batch_id: int) -> None:
            merge_batch(_landed_columns(readable), batch_id, output, ["day"])

        return [_start_batches(_decoded_once(source), publish, quarantine, checkpoint + "/batches", trigger)]
    w = (landed_events(source).writeStream.format("parquet").partitionBy("day")
         .option("checkpointLocation", checkpoint + "/landed").outputMode("append"))
    started = [_trigger(w, trigger).start(output)]
    if quarantine:
        started.append(start_quarantine(source, quarantine, checkpoint + "/quarantine", trigger))
    return started


def start_last_seen(source: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each asset's latest message and count, merged micro-batch by micro-batch.

    The running aggregate lives in the query's state store (one row per asset);
    each micro-batch's changed rows are merged into ``table``. Ties on time go
    to the highest partition, then the highest offset.
    """
    latest = F.max(F.struct("timestamp", "partition", "offset")).alias("_last")
    agg = (source.where(F.col("key").isNotNull())
           .groupBy(host_key("key").alias("host_key"))
           .agg(latest, F.count(F.lit(1)).alias("messages"))
           .select("host_key", F.col("_last.timestamp").alias("last_seen"),
                   F.col("_last.partition").alias("last_partition"), F.col("_last.offset").alias("last_offset"),
                   "messages"))
    return _start_merging(agg, table, ["host_key"], checkpoint, trigger)


#: Longest pause between an asset's messages that is no silence.
LONGEST_PAUSE = 12 * 3_600_000_000


def start_signs_of_life(source: DataFrame, table: str, checkpoint: str, pause: int = LONGEST_PAUSE,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep each asset's first and last message time in every block of ``pause`` microseconds, merged into ``table``.

    Any message counts, readable or not; those without a key are kept under a null ``host_key``. No
    pause within a block can be too long, so :func:`silences_from` finds all silences from these few
    rows. A late message changes its own block only. Read with ``read_merged(..., ["host_key", "block"])``.
    """
    block = F.floor(F.unix_micros("timestamp") / F.lit(pause)).alias("block")
    agg = source.groupBy(host_key("key").alias("host_key"), block).agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return _start_merging(agg, table, ["host_key", "block"], checkpoint, trigger)


def silences_from(signs: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """``host_key, silent_from, silent_until`` for each pause longer than ``pause``; the last is null while it lasts."""
    latest = signs.agg(F.max("last_seen").alias("latest"))
    following = F.lead("first_seen").over(Window.partitionBy("host_key").orderBy("block"))
    until = F.coalesce("silent_until", "latest")
    return (signs.where("host_key is not null")
            .select("host_key", F.col("last_seen").alias("silent_from"), following.alias("silent_until")).crossJoin(latest)
            .where(F.unix_micros(until) - F.unix_micros("silent_from") > pause)
            .select("host_key", "silent_from", "silent_until"))


def start_window_counts(source: DataFrame, table: str, checkpoint: str, window: str = WINDOW,
                        trigger: dict | None = None, watermark: str | None = None) -> StreamingQuery:
    """Running count of readable events per window and event type.

    Without ``watermark`` no late row is dropped: every late event still updates
    its window, and the state holds one row per window and type, which grows
    with the time span, not with the event volume. With ``watermark`` (such as
    ``"2 days"``) windows older than that behind the latest event are finalized
    and evicted, and events later than that are dropped.
    """
    events = decode_events(source, "skip", ["timestamp"], ["event_type"])
    if watermark:
        events = events.withWatermark("timestamp", watermark)
    # F.window keeps the watermark on the grouping key, which a computed start would not.
    agg = (events.groupBy(F.window("timestamp", window).alias("w"), "event_type")
           .agg(F.count(F.lit(1)).alias("messages"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "messages"))
    return _start_merging(agg, table, ["window_start", "window_end", "event_type"], checkpoint, trigger)


def start_match_window_counts(source: DataFrame, table: str, checkpoint: str, window: str = WINDOW,
                              trigger: dict | None = None) -> StreamingQuery:
    """Running indicator matches per window and sending key (merged into ``table``).

    Per-window totals and distinct hosts follow from this table with one small
    aggregation (:func:`matches_per_window_from`).
    """
    candidates = source.where(leading_field_may_equal(INDICATOR_EVENT_TYPE))
    d = decode_events(candidates, "skip", ["key", "timestamp"], PREDICATE_FIELDS).where(indicator_predicate())
    d = assign_windows(d, "timestamp", window)
    agg = d.groupBy("window_start", "window_end", "key").agg(F.count(F.lit(1)).alias("matches"))
    return _start_merging(agg, table, ["window_start", "window_end", "key"], checkpoint, trigger)


def matches_per_window_from(per_key: DataFrame) -> DataFrame:
    """Totals per window from per-(window, key) match counts."""
    return per_key.groupBy("window_start", "window_end").agg(
        F.sum("matches").cast("bigint").alias("matches"), F.count("key").alias("hosts"))


def run_to_completion(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def stop_after_first_batch(queries: list[StreamingQuery]) -> None:
    """Stop running queries once each has finished a micro-batch; re-raise a failure."""
    for q in queries:
        while q.isActive and not q.recentProgress:
            q.awaitTermination(0.1)
        q.stop()
        if q.exception():
            raise q.exception()


def start_template_load(stream: DataFrame, checkpoint: str, *, output: str | None = None, sink: str = "parquet",
                        servers: str | None = None, topic: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``key, value`` messages (such as template events) to a topic."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if sink == "kafka":
        return _trigger(w.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic),
                        trigger).start()
    return _trigger(w.format("parquet"), trigger).start(output)


def start_first_seen_hashes(source: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep, per non-empty file hash, its first sighting and message count, merged per micro-batch.

    The state holds one row per distinct hash, for as long as the stream runs:
    a first sighting can't be known without all hashes seen. Read with ``read_merged(...,
    ["action_file_md5"])``.
    """
    d = decode_events(source, "skip", ["partition", "offset", "key", "timestamp"], ["action_file_md5"])
    first = F.min(F.struct("timestamp", "partition", "offset", "key")).alias("f")
    agg = (d.where(F.col("action_file_md5") != "").groupBy("action_file_md5")
           .agg(first, F.count(F.lit(1)).alias("messages"))
           .select("action_file_md5", F.col("f.timestamp").alias("first_seen"),
                   F.col("f.partition").alias("first_partition"), F.col("f.offset").alias("first_offset"),
                   host_key("f.key").alias("first_host"), "messages"))
    return _start_merging(agg, table, ["action_file_md5"], checkpoint, trigger)


def start_dedupe(source: DataFrame, table: str, checkpoint: str, watermark: str | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per distinct (key, value, timestamp): first copy and copy count.

    Redeliveries carry their record's timestamp, so ``watermark`` (at least the
    longest redelivery delay) bounds the state; without it every record stays
    in state. Read with ``read_merged(..., ["key", "value", "timestamp"])``.
    """
    d = source.select("key", "value", "timestamp", "partition", "offset")
    if watermark:
        d = d.withWatermark("timestamp", watermark)
    agg = d.groupBy("key", "value", "timestamp").agg(F.min(position_code()).alias("first_position"),
                                                       F.count(F.lit(1)).alias("copies"))
    return _start_merging(agg, table, ["key", "value", "timestamp"], checkpoint, trigger)


def start_partition_summary(source: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep each topic partition's counts, offset range, gaps, time range and unreadable payloads.

    One state row per partition; each micro-batch's changed partitions are
    merged into ``table`` (read with ``read_merged(..., ["partition"])``), so the
    summary can be compared before and after a restart.
    """
    d = decode_events(source, "keep", ["partition", "offset", "timestamp"], fields=[])
    agg = (d.groupBy("partition")
           .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
                F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
                F.max("timestamp").alias("max_timestamp"),
                F.count_if(F.col(STATUS).isNotNull()).alias("unreadable"))
           .select("partition", "messages", "min_offset", "max_offset",
                   (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
                   "min_timestamp", "max_timestamp", "unreadable"))
    return _start_merging(agg, table, ["partition"], checkpoint, trigger)


def start_rule_hits(source: DataFrame, rules: DataFrame, table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep hits per indicator rule and sending asset, merged micro-batch by micro-batch.

    Rules are matched against each micro-batch (a stream-static match); the
    state holds one row per rule and asset with its hit count and first hit.
    :func:`rule_hits_from` turns the merged table into per-rule totals.
    """
    events = decode_events(source, "skip", ["partition", "offset", "key", "timestamp"])
    hits = match_rule_table(events, rules, ident=["partition", "offset", "key", "timestamp"])
    agg = hits.groupBy("indicator_id", "key").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t"))
    return _start_merging(agg, table, ["indicator_id", "key"], checkpoint, trigger)


def rule_hits_from(per_host: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: hits, distinct assets and first hit, from the merged per-(rule, asset) table."""
    return rule_totals(per_host, rules)


def start_match_enrichment(source: DataFrame, inventory: DataFrame, output: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Stream indicator matches joined to the inventory lines of their asset.

    ``inventory`` is a static DataFrame of ``key, val`` (parsed inventory
    lines); each micro-batch of matches is left-joined to it, so a match without
    inventory, or without a key, keeps one row with a null ``lookup_val``. The
    join is stateless: nothing is held between micro-batches.
    """
    candidates = source.where(leading_field_may_equal(INDICATOR_EVENT_TYPE))
    matches = (decode_events(candidates, "skip", ["partition", "offset", "key"], PREDICATE_FIELDS)
               .where(indicator_predicate())
               .select("partition", "offset", host_key("key").alias("host_key"), "action_file_name",
                       "action_file_md5"))
    inv = inventory.select(F.col("key").alias("host_key"), F.col("val").alias("lookup_val"))
    enriched = matches.join(inv, "host_key", "left").select(
        "partition", "offset", "host_key", "action_file_name", "action_file_md5", "lookup_val")
    w = enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, trigger).start(output)


def start_as_of_enrichment(source: DataFrame, lists: DataFrame, days: DataFrame, output: str, checkpoint: str,
                           quarantine: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Stream every event with the inventory lines that its asset had on the event's own day.

    ``days`` holds the deliveries (``as_of, next_as_of``), one small row each; ``lists`` their lines per
    asset (``as_of, key, inventory``). In force is the latest delivery up to the event's UTC day;
    older ones never fill in. An asset without lines there, or an event without a key, gets an empty list.

    A micro-batch reads only the deliveries in force on the days of its own events, so its cost does not grow with
    the age of the inventories; store ``lists`` partitioned by ``as_of``. The topic is read and decoded
    once. Unreadable messages go to ``quarantine``, if given, with their position, value and reason.
    """
    day = utc_day("timestamp")

    def publish(readable: DataFrame, batch_id: int) -> None:
        seen = readable.select(day.alias("day")).distinct()
        in_force = (F.col("as_of") <= F.col("day")) & (F.col("next_as_of").isNull() | (F.col("day") < F.col("next_as_of")))
        found = seen.join(F.broadcast(days), in_force).select("day", "as_of").collect()  # one row a calendar day
        dates = readable.sparkSession.createDataFrame(found, "day date, as_of date")
        needed = lists.where(F.col("as_of").isin(sorted({r.as_of for r in found})))
        enriched = (readable.withColumn("host_key", host_key("key")).withColumn("day", day)
                    .join(F.broadcast(dates), "day", "left")
                    .join(needed.withColumnRenamed("key", "host_key"), ["as_of", "host_key"], "left")
                    .select("partition", "offset", "host_key", "timestamp", *EVENT_FIELDS,
                            F.coalesce("inventory", F.array().cast("array<string>")).alias("inventory")))
        merge_batch(enriched, batch_id, output)

    return _start_batches(_decoded_once(source), publish, quarantine, checkpoint, trigger)
