"""Topic sources and sinks: Kafka, or a file-backed topic with Kafka's columns.

A file-backed topic is a Parquet file or folder whose rows have the columns of
a Kafka source read (``key, value, topic, partition, offset, timestamp,
timestampType``). It stands in for a broker in tests and backfills, and lets a
stream be replayed from storage. The Kafka route needs the Spark Kafka
connector on the classpath; the options mirror Spark's Kafka source.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TOPIC_SCHEMA
from ..session import is_local_file, local_path

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def _file_topic_reader(reader, location: str):
    """Point a (stream) reader at a Parquet topic given as a file or a folder."""
    if is_local_file(location):
        folder, name = os.path.split(local_path(location).rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def read_topic(spark: SparkSession, location: str | None = None, *, stream: bool = False,
               fmt: str = "parquet", servers: str | None = None, topic: str | None = None,
               starting_offsets: str = "earliest", ending_offsets: str | None = None,
               files_per_trigger: int | None = None, group_id: str | None = None,
               max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
               partitions: list[int] | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic as a table or a stream, with Kafka's columns.

    ``fmt='kafka'`` uses Spark's Kafka source (``servers``, ``topic``,
    ``starting_offsets``; ``ending_offsets`` for a bounded read; ``group_id``
    for a fixed consumer group, which Spark otherwise generates;
    ``max_offsets_per_trigger`` to bound each micro-batch; ``min_partitions`` to
    split large offset ranges over more tasks than the topic has partitions;
    ``partitions`` to read only those). ``fmt='parquet'``
    reads a file-backed topic at ``location``; as a stream it starts from the
    earliest data and picks up files added later, ``files_per_trigger`` at a time. Of the Kafka arguments
    it takes ``partitions`` and, for a table, offsets in Kafka's JSON form; any other raises an error.
    """
    if fmt == "kafka":
        r = (spark.readStream if stream else spark.read).format("kafka")
        r = r.option("kafka.bootstrap.servers", servers)
        if partitions is None:
            r = r.option("subscribe", topic)
        else:  # offsets for some partitions only are accepted with these assigned
            r = r.option("assign", json.dumps({topic: sorted(int(p) for p in partitions)}))
        r = r.option("startingOffsets", starting_offsets)
        if ending_offsets and not stream:
            r = r.option("endingOffsets", ending_offsets)
        if group_id:
            r = r.option("kafka.group.id", group_id)
        if max_offsets_per_trigger and stream:
            r = r.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
        if min_partitions:
            r = r.option("minPartitions", str(int(min_partitions)))
        for k, v in (options or {}).items():
            r = r.option(k, v)
        return r.load().select(*TOPIC_COLUMNS)
    if fmt != "parquet":
        raise ValueError(f"unknown topic format {fmt!r}")
    unused = {"servers": servers, "topic": topic, "group_id": group_id, "options": options,
              "max_offsets_per_trigger": max_offsets_per_trigger, "min_partitions": min_partitions}
    if given := [name for name, value in unused.items() if value]:
        raise ValueError(f"a file-backed topic takes no {', '.join(given)}")
    r = (spark.readStream if stream else spark.read).schema(TOPIC_SCHEMA)
    if files_per_trigger and stream:
        r = r.option("maxFilesPerTrigger", str(files_per_trigger))
    df = _file_topic_reader(r, location).select(*TOPIC_COLUMNS)
    if partitions is not None:
        df = df.where(F.col("partition").isin([int(p) for p in partitions]))
    for offsets, is_start in ((starting_offsets, True), (ending_offsets, False)):
        if offsets not in (None, "earliest" if is_start else "latest"):
            df = df.where(_within_offsets(offsets, is_start, stream))
    return df


def _within_offsets(offsets: str, is_start: bool, stream: bool):
    """Predicate for offsets in Kafka's JSON form; -2 is the earliest and -1 the latest, partitions not named are whole."""
    if stream or not offsets.lstrip().startswith("{"):
        raise ValueError("a file-backed topic takes offsets for a table only, in Kafka's JSON form")
    (bounds,) = json.loads(offsets).values()
    keep = F.lit(True)
    for p, o in bounds.items():
        own = F.col("partition") == int(p)
        everything = o == (-2 if is_start else -1)
        inside = F.lit(everything) if o < 0 else F.col("offset") >= o if is_start else F.col("offset") < o
        keep = keep & (~own | inside)
    return keep


def offset_ranges_filter(ranges: dict[int, tuple[int, int]]):
    """Predicate for ``{partition: (start inclusive, end exclusive)}``; pushed to the scan."""
    if not ranges:
        raise ValueError("at least one partition range is required")
    cond = None
    for p, (start, end) in sorted(ranges.items()):
        c = (F.col("partition") == int(p)) & (F.col("offset") >= int(start)) & (F.col("offset") < int(end))
        cond = c if cond is None else (cond | c)
    return cond


def kafka_offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Per-partition offsets in the JSON form Kafka source options expect."""
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def read_topic_ranges(spark: SparkSession, location: str | None, ranges: dict[int, tuple[int, int]], *,
                      fmt: str = "parquet", servers: str | None = None, topic: str | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Rows of the given partitions inside ``[start, end)`` offset ranges only."""
    if fmt == "kafka":
        df = read_topic(spark, fmt="kafka", servers=servers, topic=topic,
                        starting_offsets=kafka_offsets_json(topic, {p: s for p, (s, _) in ranges.items()}),
                        ending_offsets=kafka_offsets_json(topic, {p: e for p, (_, e) in ranges.items()}),
                        min_partitions=min_partitions, partitions=list(ranges))
        return df
    return read_topic(spark, location).where(offset_ranges_filter(ranges))


def write_topic(df: DataFrame, location: str | None = None, *, fmt: str = "parquet",
                servers: str | None = None, topic: str | None = None, mode: str = "append") -> None:
    """Publish ``key, value`` rows (batch) to Kafka or to a file-backed topic."""
    if fmt == "kafka":
        (df.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    elif fmt == "parquet":
        df.write.mode(mode).parquet(location)
    else:
        raise ValueError(f"unknown topic format {fmt!r}")
