"""Streaming jobs run to completion over a file-backed topic.

Each function starts its stream with an ``availableNow`` trigger over the
topic in ``tables_dir``, waits until every row present has been processed,
and returns what the sink holds. Outputs and checkpoints go to a fresh folder
under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import EVENT_COLUMNS
from ..session import work_path
from ..sources.lines import read_written
from ..sources.topic import read_topic
from ..streaming import jobs as J
from ..streaming.upserts import read_merged
from .tables import table_path


def topic_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "action_topic"), stream=True,
                      files_per_trigger=files_per_trigger)


def read_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic consumed as a stream from the earliest offset, key as text."""
    out = work_path(spark, "topic-copy")
    J.run_to_completion(J.start_topic_copy(topic_stream(spark, tables_dir), out + "/rows", out + "/checkpoint"))
    return spark.read.parquet(out + "/rows")


def filter_indicator_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming indicator filter's output topic (``key, value``)."""
    out = work_path(spark, "filter-stream")
    J.run_to_completion(J.start_filter_stream(topic_stream(spark, tables_dir), out + "/checkpoint",
                                              output=out + "/topic", quarantine=out + "/quarantine"))
    return read_written(spark, out + "/topic", "key binary, value binary")


def stream_sql_user_query(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """A user's SQL over the decoded, windowed stream, published as encoded messages.

    The default text keeps registry events that write autostart (``Run``) keys,
    windowed on message time; messages are keyed by their own time, so the
    query must keep the ``timestamp`` column (``SELECT *`` does).
    """
    query = query or ("SELECT * FROM PCOLLECTION "
                      "WHERE event_type IN ('4', '5') AND action_register_key_name LIKE '%\\\\Run%' ESCAPE '/' "
                      "AND window_end > window_start")
    out = work_path(spark, "sql-stream")
    J.run_to_completion(J.start_filter_stream(topic_stream(spark, tables_dir), out + "/checkpoint",
                                              output=out + "/topic", query=query, window_time="timestamp",
                                              key_time="timestamp"))
    return read_written(spark, out + "/topic", "key binary, value binary")


def land_topic_as_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events landed as Parquet folders by day, read back."""
    out = work_path(spark, "landed")
    J.run_to_completion(J.start_landing(topic_stream(spark, tables_dir), out + "/events", out + "/checkpoint",
                                        quarantine=out + "/quarantine"))
    return read_written(spark, out + "/events", "source_partition int, source_offset long, host_key string, "
                        f"timestamp timestamp, day date, {EVENT_COLUMNS}")


def asset_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's latest message, merged from the stream micro-batch by micro-batch."""
    out = work_path(spark, "last-seen")
    J.run_to_completion(J.start_last_seen(topic_stream(spark, tables_dir), out + "/table", out + "/checkpoint"))
    return read_merged(spark, out + "/table", ["host_key"], "host_key string, last_seen timestamp, "
                       "last_partition int, last_offset long, messages long")


def events_per_window_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable events per 5-second window and event type, counted by a stream."""
    out = work_path(spark, "window-counts")
    J.run_to_completion(J.start_window_counts(topic_stream(spark, tables_dir), out + "/table", out + "/checkpoint"))
    return read_merged(spark, out + "/table", ["window_start", "window_end", "event_type"],
                       "window_start timestamp, window_end timestamp, event_type string, messages long")


def matches_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator matches and distinct hosts per 5-second window, counted by a stream."""
    out = work_path(spark, "match-windows")
    J.run_to_completion(J.start_match_window_counts(topic_stream(spark, tables_dir), out + "/table",
                                                    out + "/checkpoint"))
    per_key = read_merged(spark, out + "/table", ["window_start", "window_end", "key"],
                          "window_start timestamp, window_end timestamp, key binary, matches long")
    return J.matches_per_window_from(per_key)


def filter_stream_in_runs(spark: SparkSession, source_dir: str, work: str, add_more) -> DataFrame:
    """Run the streaming filter, stop it with input left, let ``add_more()`` add some, and resume.

    Both runs share one checkpoint; the second starts from the offsets the
    first committed. Returns the output topic after both runs.
    """
    ck, out = work + "/checkpoint", work + "/topic"
    src = read_topic(spark, source_dir, stream=True, files_per_trigger=1)
    # Far apart, the triggers leave the files after the first one to the second run.
    J.stop_after_first_batch(J.start_filter_stream(src, ck, output=out, trigger={"processingTime": "1 hour"}))
    add_more()
    src = read_topic(spark, source_dir, stream=True)  # all that is left at once, in parts of bounded size
    J.run_to_completion(J.start_filter_stream(src, ck, output=out))
    return read_written(spark, out, "key binary, value binary")


#: Jobs runnable by name from the command line (``spindle report <name>``).
REPORTS = (
    "asset_last_seen",
    "events_per_window_by_type",
    "matches_per_window",
)
