"""Schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

#: Field names of the endpoint-action record, in wire order.
EVENT_FIELDS = (
    "event_type",
    "action_file_name",
    "action_file_md5",
    "action_register_key_name",
    "action_register_data",
)

#: Event record as a Spark struct: five required strings.
EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), False) for f in EVENT_FIELDS])

#: Columns of a topic read through the Kafka source (and of a file-backed topic).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: The event fields as a list of columns.
EVENT_COLUMNS = ", ".join(f"{f} string" for f in EVENT_FIELDS)

#: Columns of a text-line table: one row per line of a file.
LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

#: The enrichment output record: one required string.
ROW_SCHEMA = T.StructType([T.StructField("row", T.StringType(), False)])

#: Field names of a scan line and of an inventory line, in file order.
SCAN_FIELDS = ("key", "file_name", "file_md5", "event_type", "seen_on")
INVENTORY_FIELDS = ("key", "hostname", "site", "os", "owner")
