"""Kafka routes pass Spark's documented options (checked with a recording stand-in).

No broker or connector is needed: the stand-in records the calls a Kafka read
or write would make.
"""

from spindle.sources.topic import TOPIC_COLUMNS, kafka_offsets_json, read_topic, read_topic_ranges, write_topic


class Recorder:
    """Stands in for a DataFrameReader/Writer and the frames they return."""

    def __init__(self, log):
        self.log = log

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.log.append((name, args))
            return self
        return call

    @property
    def read(self):
        self.log.append(("read", ()))
        return self

    @property
    def readStream(self):
        self.log.append(("readStream", ()))
        return self

    @property
    def write(self):
        self.log.append(("write", ()))
        return self


def options(log):
    return {a[0]: a[1] for name, a in log if name == "option"}


def test_stream_read_options():
    log = []
    read_topic(Recorder(log), fmt="kafka", servers="b1:9092,b2:9092", topic="endpoint-actions", stream=True,
               group_id="filters", max_offsets_per_trigger=1_000_000)
    assert ("readStream", ()) in log and ("format", ("kafka",)) in log
    assert options(log) == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "endpoint-actions",
                            "startingOffsets": "earliest", "kafka.group.id": "filters",
                            "maxOffsetsPerTrigger": "1000000"}
    assert ("select", tuple(TOPIC_COLUMNS)) in log


def test_bounded_range_read_options():
    log = []
    read_topic_ranges(Recorder(log), None, {0: (10, 20), 3: (5, 6)}, fmt="kafka", servers="b:9092", topic="t",
                      min_partitions=64)
    opts = options(log)
    assert opts["minPartitions"] == "64"
    assert opts["assign"] == '{"t": [0, 3]}' and "subscribe" not in opts
    assert opts["startingOffsets"] == kafka_offsets_json("t", {0: 10, 3: 5}) == '{"t": {"0": 10, "3": 5}}'
    assert opts["endingOffsets"] == '{"t": {"0": 20, "3": 6}}'
    assert ("read", ()) in log


def test_batch_write_options():
    log = []
    write_topic(Recorder(log), fmt="kafka", servers="b:9092", topic="out")
    assert ("select", ("key", "value")) in log and ("format", ("kafka",)) in log and ("save", ()) in log
    assert options(log) == {"kafka.bootstrap.servers": "b:9092", "topic": "out"}


def test_a_file_backed_topic_obeys_partitions_and_offsets(spark, data_dir):
    import pytest

    location = f"{data_dir}/sf0.001/action_topic.parquet"
    rows = {(r.partition, r.offset) for r in read_topic(spark, location).collect()}
    p = min(p for p, _ in rows)
    offsets = sorted(o for q, o in rows if q == p)
    got = read_topic(spark, location, partitions=[p], starting_offsets=kafka_offsets_json("t", {p: offsets[3]}),
                     ending_offsets=kafka_offsets_json("t", {p: offsets[9]})).collect()
    assert sorted(r.offset for r in got) == offsets[3:9]
    open_ends = read_topic(spark, location, starting_offsets='{"t": {"%d": -2}}' % p, ending_offsets='{"t": {"%d": -1}}' % p)
    assert {(r.partition, r.offset) for r in open_ends.collect()} == rows
    for wrong in ({"servers": "b:9092"}, {"group_id": "g"}, {"starting_offsets": "latest"},
                  {"stream": True, "starting_offsets": kafka_offsets_json("t", {0: 1})}):
        with pytest.raises(ValueError):
            read_topic(spark, location, **wrong)


def test_the_one_shot_filter_can_publish_to_kafka(monkeypatch, spark, data_dir):
    from spindle import cli
    from spindle.sources import topic

    published = []
    monkeypatch.setattr(topic, "write_topic", lambda df, location=None, **kw: published.append((df.columns, location, kw)))
    cli.main(["filter-batch", "--source", f"{data_dir}/sf0.001/action_topic.parquet", "--output-servers", "b:9092"])
    (columns, location, kw), = published
    assert {"key", "value"} <= set(columns) and location is None
    assert kw == {"fmt": "kafka", "servers": "b:9092", "topic": "endpoint-actions-matched"}
