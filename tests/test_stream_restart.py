"""Stateful stream jobs restarted from their checkpoint count every message once.

The topic here is made up for the test: keys host-0..host-4 (every seventh
message keyless), some unreadable payloads and some late timestamps, delivered
in two batches of files with a restart in between.
"""

import datetime as dt
import os
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindle.functions.avro import encode_record
from spindle.operators.codec import decode_binary_array
from spindle.sources.topic import read_topic
from spindle.streaming import jobs as J
from spindle.streaming.upserts import read_merged

BASE = 1_800_000_000


def made_up_topic(spark, lo, hi):
    i = F.col("id")
    payload = encode_record((i % 4 + 1).cast("string"),
                            F.when(i % 3 == 0, F.lit("bad.exe")).otherwise(F.lit("ok.exe")),
                            F.md5(i.cast("string")), F.lit("Key"), F.lit(""))
    return spark.range(lo, hi).select(
        F.when(i % 7 == 0, F.lit(None)).otherwise(F.concat(F.lit("host-"), (i % 5).cast("string")))
        .cast("binary").alias("key"),
        F.when(i % 13 == 0, F.unhex(F.lit("01"))).otherwise(payload).alias("value"),
        F.lit("endpoint-actions").alias("topic"), (i % 3).cast("int").alias("partition"), i.alias("offset"),
        F.timestamp_seconds(F.lit(BASE) + i * 2 - F.when(i % 11 == 0, F.lit(600)).otherwise(F.lit(0)))
        .alias("timestamp"),
        F.lit(0).alias("timestampType"))


def run_twice(spark, tmp_dir, start):
    src, ck, out = (os.path.join(tmp_dir, p) for p in ("src", "ck", "out"))
    made_up_topic(spark, 0, 200).repartition(3).write.parquet(src)
    J.run_to_completion(start(read_topic(spark, src, stream=True, files_per_trigger=1), out, ck))
    made_up_topic(spark, 200, 400).repartition(3).write.mode("append").parquet(src)
    J.run_to_completion(start(read_topic(spark, src, stream=True, files_per_trigger=1), out, ck))
    rows = made_up_topic(spark, 0, 400).collect()
    return out, rows


def decoded(rows):
    fields, status = decode_binary_array(pa.array([r.value for r in rows], pa.binary()), 5)
    cols = [f.to_pylist() for f in fields]
    return [(r, [c[k] for c in cols]) for k, r in enumerate(rows) if status[k].as_py() is None]


def test_last_seen_survives_restart(spark, tmp_dir):
    out, rows = run_twice(spark, tmp_dir, lambda s, o, c: J.start_last_seen(s, o, c))
    want = {}
    for r in rows:
        if r.key is None:
            continue
        k = bytes(r.key).decode()
        best, n = want.get(k, ((dt.datetime.min, -1, -1), 0))
        want[k] = (max(best, (r.timestamp, r.partition, r.offset)), n + 1)
    got = {r.host_key: ((r.last_seen, r.last_partition, r.last_offset), r.messages)
           for r in read_merged(spark, out, ["host_key"]).collect()}
    assert got == want


def test_window_counts_survive_restart(spark, tmp_dir):
    out, rows = run_twice(spark, tmp_dir, lambda s, o, c: J.start_window_counts(s, o, c))
    want = defaultdict(int)
    for r, f in decoded(rows):
        sec = int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp()) if r.timestamp.tzinfo else \
            int((r.timestamp - dt.datetime(1970, 1, 1)).total_seconds())
        want[(sec - sec % 5, f[0])] += 1
    got = {}
    for r in read_merged(spark, out, ["window_start", "window_end", "event_type"]).collect():
        start = int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds())
        assert (r.window_end - r.window_start).total_seconds() == 5
        got[(start, r.event_type)] = r.messages
    assert got == dict(want)


def test_as_of_enrichment_reads_only_the_deliveries_in_force(spark, tmp_dir):
    """The topic spans one day; the inventories are made up, and the file of a later one can't be read."""
    day = dt.date(2027, 1, 15)
    deliveries = [day - dt.timedelta(30), day - dt.timedelta(2), day + dt.timedelta(1)]
    lists = [(f"host-{k}", [f"{d} {k}"], d) for d in deliveries[:2] for k in range(4) if (d, k) != (deliveries[1], 3)]
    columns = "key string, inventory array<string>, as_of date"
    spark.createDataFrame(lists, columns).write.partitionBy("as_of").parquet(tmp_dir + "/lists")
    os.makedirs(f"{tmp_dir}/lists/as_of={deliveries[2]}")
    with open(f"{tmp_dir}/lists/as_of={deliveries[2]}/part-0.parquet", "wb") as damaged:
        damaged.write(b"made up for the test: no Parquet file")
    stored = spark.read.schema(columns).parquet(tmp_dir + "/lists")
    days = spark.createDataFrame(list(zip(deliveries, deliveries[1:] + [None])), "as_of date, next_as_of date")
    out, rows = run_twice(spark, tmp_dir, lambda s, o, c: J.start_as_of_enrichment(s, stored, days, o, c, o + "-bad"))
    got = {(r.partition, r.offset): (r.host_key, r.inventory) for r in spark.read.parquet(out).collect()}
    want = {}
    for r, _ in decoded(rows):
        host = bytes(r.key).decode() if r.key is not None else None
        listed = host in ("host-0", "host-1", "host-2")  # host-3 left with the latest delivery, host-4 was never listed
        want[r.partition, r.offset] = (host, [f"{deliveries[1]} {host[-1]}"] if listed else [])
    assert got == want and spark.read.parquet(out).count() == len(want)
    assert spark.read.parquet(out + "-bad").count() == len(rows) - len(want)


@pytest.mark.parametrize("per_batch", [True, False])
def test_landing_writes_each_readable_message_once(spark, tmp_dir, per_batch):
    def start(s, o, c):
        return J.start_landing(s, o, c, quarantine=o + "-quarantine", per_batch=per_batch)
    out, rows = run_twice(spark, tmp_dir, start)
    landed = spark.read.parquet(out)
    assert landed.count() == len(decoded(rows))
    assert landed.select("source_partition", "source_offset").distinct().count() == len(decoded(rows))
    bad = spark.read.parquet(out + "-quarantine")
    assert sorted(r.offset for r in bad.collect()) == sorted(r.offset for r in rows if r.offset % 13 == 0)
    assert landed.where(F.col("day") != F.to_date("timestamp")).count() == 0


def test_compacted_table_reads_the_same(spark, tmp_dir):
    from spindle.streaming.upserts import compact
    out, _ = run_twice(spark, tmp_dir, lambda s, o, c: J.start_last_seen(s, o, c))
    before = sorted(read_merged(spark, out, ["host_key"]).collect())
    after = sorted(read_merged(spark, compact(spark, out, ["host_key"], out + "-compact"), ["host_key"]).collect())
    assert before == after
    assert spark.read.parquet(out + "-compact").select("batch").distinct().count() == 1


def test_first_seen_stream_equals_batch(spark, data_dir, tmp_dir):
    from spindle.plans import topic as T
    tables = f"{data_dir}/odd"
    src = read_topic(spark, f"{tables}/action_topic.parquet", stream=True)
    J.run_to_completion(J.start_first_seen_hashes(src, tmp_dir + "/t", tmp_dir + "/ck"))
    got = read_merged(spark, tmp_dir + "/t", ["action_file_md5"])
    assert sorted(got.collect()) == sorted(T.first_seen_file_hashes(spark, tables).select(*got.columns).collect())


def test_dedupe_stream_survives_restart_and_equals_batch(spark, tmp_dir):
    from spindle.operators.positions import position_offset, position_partition
    out, rows = run_twice(spark, tmp_dir, lambda s, o, c: J.start_dedupe(s, o, c))
    got = (read_merged(spark, out, ["key", "value", "timestamp"])
           .select(position_partition("first_position").alias("p"), position_offset("first_position").alias("o"),
                   "copies"))
    want = defaultdict(list)
    for r in rows:
        want[(r.key, r.value, r.timestamp)].append((r.partition, r.offset))
    assert sorted(tuple(r) for r in got.collect()) == sorted(min(v) + (len(v),) for v in want.values())


def test_partition_summary_survives_restart(spark, tmp_dir):
    out, rows = run_twice(spark, tmp_dir, lambda s, o, c: J.start_partition_summary(s, o, c))
    want = {}
    for p in {r.partition for r in rows}:
        mine = [r for r in rows if r.partition == p]
        offs = [r.offset for r in mine]
        want[p] = (len(mine), min(offs), max(offs), max(offs) - min(offs) + 1 - len(mine),
                   min(r.timestamp for r in mine), max(r.timestamp for r in mine),
                   sum(1 for r in mine if r.offset % 13 == 0))
    got = {r.partition: tuple(r)[1:] for r in read_merged(spark, out, ["partition"]).select(
        "partition", "messages", "min_offset", "max_offset", "gaps", "min_timestamp", "max_timestamp",
        "unreadable").collect()}
    assert got == want


def test_snapshots_bound_what_readers_read(spark, tmp_dir):
    from spindle.streaming.upserts import merger
    table = tmp_dir + "/table"
    merge = merger(table, ["k"], snapshot_every=3)
    for batch in range(8):  # each batch changes key 0 and one other
        rows = [(0, batch), (batch + 1, batch)]
        merge(spark.createDataFrame(rows, "k int, v int"), batch)
    merge(spark.createDataFrame(rows, "k int, v int"), 7)  # run again after a failure
    got = read_merged(spark, table, ["k"])
    assert sorted(map(tuple, got.collect())) == [(0, 7)] + [(i + 1, i) for i in range(8)]
    folders = {os.path.dirname(f).removeprefix("file://").split("/table/")[1] for f in got.inputFiles()}
    assert folders == {"_snapshots/batch=5", "batch=6", "batch=7"}


def test_filter_stopped_with_input_left_publishes_each_match_once(spark, tmp_dir):
    from spindle.plans.streams import filter_stream_in_runs
    source = tmp_dir + "/source"
    made_up_topic(spark, 0, 300).repartition(4).write.parquet(source)
    published = []

    def add_more():
        published.append(spark.read.parquet(tmp_dir + "/run/topic").count())
        made_up_topic(spark, 300, 400).repartition(2).write.mode("append").parquet(source)

    got = filter_stream_in_runs(spark, source, tmp_dir + "/run", add_more)
    matches = [bytes(r.value) for r, f in decoded(made_up_topic(spark, 0, 400).collect()) if f[0] == "3" and f[1] == "bad.exe"]
    assert sorted(bytes(r.value) for r in got.collect()) == sorted(matches)
    early = sum(1 for r, f in decoded(made_up_topic(spark, 0, 300).collect()) if f[0] == "3" and f[1] == "bad.exe")
    assert 0 < published[0] < early
