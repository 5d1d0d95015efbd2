"""Bulk generation of template events and loading them onto a topic.

A constant event is encoded once (Catalyst folds the encoder over literals)
and written ``n`` times by ``spark.range``, one task per partition and no
shuffle, instead of a single client thread sending in a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.avro import encode_event
from ..schemas import EVENT_FIELDS
from .topic import write_topic

#: The load generator's event: an indicator match on every field it tests.
TEMPLATE_EVENT = {
    "event_type": "3",
    "action_file_name": "bad.exe",
    "action_file_md5": "99999999",
    "action_register_key_name": "BadKey",
    "action_register_data": "fakeKeyValue",
}


def template_events(spark: SparkSession, n: int, template: dict[str, str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """``n`` copies of ``template`` as event rows, spread over ``partitions`` tasks."""
    template = dict(template or TEMPLATE_EVENT)
    missing = [f for f in EVENT_FIELDS if f not in template]
    if missing:
        raise ValueError(f"template lacks {missing}")
    ids = spark.range(n, numPartitions=partitions) if partitions else spark.range(n)
    return ids.select(*[F.lit(template[f]).alias(f) for f in EVENT_FIELDS])


def template_messages(spark: SparkSession, n: int, template: dict[str, str] | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Keyless ``key, value`` messages carrying the encoded template event."""
    events = template_events(spark, n, template, partitions)
    return events.select(F.lit(None).cast("binary").alias("key"), encode_event().alias("value"))


def load_topic(spark: SparkSession, n: int, location: str | None = None, *, fmt: str = "parquet",
               servers: str | None = None, topic: str | None = None, template: dict[str, str] | None = None,
               partitions: int | None = None) -> None:
    """Publish ``n`` template messages to Kafka or to a file-backed topic."""
    write_topic(template_messages(spark, n, template, partitions), location, fmt=fmt, servers=servers, topic=topic)


def template_stream(spark: SparkSession, rows_per_batch: int, template: dict[str, str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """An unbounded stream of keyless template messages, ``rows_per_batch`` per micro-batch.

    Built on Spark's ``rate-micro-batch`` source, so every micro-batch holds the
    same number of rows whatever the trigger interval.
    """
    template = dict(template or TEMPLATE_EVENT)
    r = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
    if partitions:
        r = r.option("numPartitions", str(partitions))
    events = r.load().select(*[F.lit(template[f]).alias(f) for f in EVENT_FIELDS])
    return events.select(F.lit(None).cast("binary").alias("key"), encode_event().alias("value"))
