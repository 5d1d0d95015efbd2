"""Operators on endpoint-action events: windows, SQL, indicators and keys."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.avro import length_prefix
from ..schemas import EVENT_FIELDS
from .codec import decode_records

#: The indicator predicate of the streaming filter, as SQL over PCOLLECTION.
DEFAULT_QUERY = ("select * from PCOLLECTION where event_type = '3' AND "
                 "(action_file_name LIKE 'bad.exe' OR action_file_md5 LIKE '99999999')")
#: Name the event rows are bound to in a user's SQL text.
VIEW_NAME = "PCOLLECTION"
#: Window size of the streaming filter.
WINDOW = "5 seconds"

_view_lock = threading.Lock()


def host_key(key: str | Column = "key") -> Column:
    """A message key's bytes as UTF-8 text; null stays null."""
    k = F.col(key) if isinstance(key, str) else key
    return k.cast("string")


#: The fields the indicator predicate reads.
PREDICATE_FIELDS = ["event_type", "action_file_name", "action_file_md5"]


def decode_events(topic: DataFrame, on_error: str = "skip", keep: list[str] | None = None,
                  fields: list[str] | None = None) -> DataFrame:
    """Decode topic rows into event fields.

    ``keep`` names the topic columns to carry along (default: partition, offset);
    they are selected before decoding so the Python worker sees nothing else.
    ``fields`` limits the decoded columns (default: all five); every field is
    still validated. See :func:`spindle.operators.codec.decode_records` for
    ``on_error``.
    """
    keep = list(keep if keep is not None else ["partition", "offset"])
    cols = keep + (["value"] if "value" not in keep else [])
    return decode_records(topic.select(*cols), "value", EVENT_FIELDS, on_error, select=fields,
                          keep_value="value" in keep)


def _interval_us(size: str) -> int:
    n, unit = size.split()
    scale = {"second": 1_000_000, "seconds": 1_000_000, "minute": 60_000_000, "minutes": 60_000_000,
             "millisecond": 1000, "milliseconds": 1000, "hour": 3_600_000_000, "hours": 3_600_000_000}
    return int(float(n) * scale[unit.lower()])


def assign_windows(df: DataFrame, ts: str = "timestamp", size: str = WINDOW) -> DataFrame:
    """Add ``window_start`` and ``window_end``: the epoch-aligned tumbling window.

    The window is ``[start, start + size)`` in UTC. No row is dropped, delayed
    or merged, late and out-of-order rows included; a null time gives null
    bounds instead of losing the row.
    """
    us = _interval_us(size)
    micros = F.unix_micros(F.col(ts))
    start = micros - F.pmod(micros, F.lit(us))
    return (df.withColumn("window_start", F.timestamp_micros(start))
            .withColumn("window_end", F.timestamp_micros(start + F.lit(us))))


def apply_sql(df: DataFrame, query: str = DEFAULT_QUERY, view: str = VIEW_NAME) -> DataFrame:
    """Run a SQL text over ``df`` bound to the table name ``view``.

    Works for tables and streams. The view is registered and the query analyzed
    under a lock, so concurrent callers in one session do not see each other's
    rows.
    """
    spark = df.sparkSession
    with _view_lock:
        df.createOrReplaceTempView(view)
        try:
            out = spark.sql(query)
            out.schema  # analyze while the view still names df
        finally:
            spark.catalog.dropTempView(view)
    return out


#: The indicator predicate's event type, file name and file hash.
INDICATOR_EVENT_TYPE = "3"
INDICATOR_FILE_NAME = "bad.exe"
INDICATOR_FILE_MD5 = "99999999"


def indicator_predicate(event_type: str = INDICATOR_EVENT_TYPE, file_name: str = INDICATOR_FILE_NAME,
                        file_md5: str = INDICATOR_FILE_MD5) -> Column:
    """The indicator test: exact type, and exact file name or exact hash."""
    return ((F.col("event_type") == F.lit(event_type))
            & ((F.col("action_file_name") == F.lit(file_name)) | (F.col("action_file_md5") == F.lit(file_md5))))


def leading_field_may_equal(text: str, value: str | Column = "value") -> Column:
    """A cheap test on raw payloads, true for every readable one whose first field is ``text``.

    Such a payload starts with the one-byte length prefix of ``text`` and its
    UTF-8 bytes, unless the length is written with a longer (non-minimal)
    varint, whose first byte has the high bit set; those are kept too. Rows
    failing the test cannot hold ``text`` in their first field, so a job that
    keeps only such events can drop them before decoding.
    """
    v = F.col(value) if isinstance(value, str) else value
    data = text.encode("utf-8")
    if len(data) >= 64:
        return F.lit(True)
    prefix = bytes([2 * len(data)]) + data
    return (F.substring(v, 1, len(prefix)) == F.lit(prefix)) | (F.substring(v, 1, 1) >= F.lit(b"\x80"))


def match_indicators(events: DataFrame, **kw) -> DataFrame:
    """Decoded events that satisfy :func:`indicator_predicate`."""
    return events.where(indicator_predicate(**kw))


def _loose(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"\A +| +\z", ""))


def indicator_near_misses(events: DataFrame, event_type: str = INDICATOR_EVENT_TYPE,
                          file_name: str = INDICATOR_FILE_NAME, file_md5: str = INDICATOR_FILE_MD5) -> DataFrame:
    """Events that match only once case, surrounding spaces and leading zeros are ignored."""
    loose_type = F.regexp_replace(_loose(F.col("event_type")), r"\A0+", "")
    loose = ((loose_type == event_type.lstrip("0"))
             & ((_loose(F.col("action_file_name")) == file_name.lower())
                | (_loose(F.col("action_file_md5")) == file_md5.lower())))
    exact = indicator_predicate(event_type, file_name, file_md5)
    return events.where(loose & ~exact)


def check_event_columns(df: DataFrame) -> None:
    """Fail early unless ``df`` keeps all five event fields by name, as strings."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    missing = [f for f in EVENT_FIELDS if types.get(f) != "string"]
    if missing:
        raise ValueError(f"query output lacks event fields {missing}; the encoder needs all of {list(EVENT_FIELDS)}")


def time_key(ts: str | Column = "timestamp") -> Column:
    """Epoch milliseconds of a timestamp (rounded down) as UTF-8 decimal text bytes."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    millis = (micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)
    return millis.cast("long").cast("string").cast("binary")


def processing_time_key() -> Column:
    """Current epoch milliseconds as text bytes (fixed per micro-batch in Spark)."""
    return F.unix_millis(F.current_timestamp()).cast("string").cast("binary")


def with_encoded_event(events: DataFrame, out: str = "value") -> DataFrame:
    """Add ``out``: the Avro payload of the five event columns.

    The length prefixes are computed in a projection of their own; referenced
    twice by the next one (null check and concatenation), they stay a separate
    operator, which keeps each generated method small enough for the JIT
    whatever the session's code generation limits. A null field fails the query.
    """
    check_event_columns(events)
    prefixes = [f"_prefix_{i}" for i in range(len(EVENT_FIELDS))]
    staged = events.select("*", *[length_prefix(F.col(f)).alias(p) for f, p in zip(EVENT_FIELDS, prefixes)])
    missing = None
    for c in list(EVENT_FIELDS) + prefixes:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    payload = F.concat(*[F.concat(F.col(p), F.col(f).cast("binary")) for f, p in zip(EVENT_FIELDS, prefixes)])
    value = F.when(missing, F.raise_error(F.lit("null field in event: Avro strings are required"))) \
        .otherwise(payload)
    return staged.withColumn(out, value).drop(*prefixes)


def encode_messages(events: DataFrame, key: Column | None = None) -> DataFrame:
    """``key, value`` messages: the re-encoded event and a key (processing time by default)."""
    k = processing_time_key() if key is None else key
    return with_encoded_event(events, "_payload").select(k.alias("key"), F.col("_payload").alias("value"))


def like_literal(pattern: str) -> str:
    """A LIKE pattern in which backslash is an ordinary character (for Spark's LIKE)."""
    return pattern.replace("\\", "\\\\")


def like_literal_col(pattern: Column) -> Column:
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def has_wildcard(pattern: Column) -> Column:
    return pattern.contains("%") | pattern.contains("_")
