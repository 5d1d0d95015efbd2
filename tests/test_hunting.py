"""Jobs that look for attacks: against reference SQL, and against plain loops on made-up events."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from spindle.plans import topic
from spindle.session import work_path
from spindle.streaming import jobs as J
from spindle.streaming.upserts import read_merged


START = dt.datetime(2026, 11, 2)


def made_up_events(spark, seed=1, n=600):
    """Events of one busy asset and a few others, some at the same time and some repeated."""
    rng = random.Random(seed)
    kinds = [("3", "bad.exe", "99999999", ""), ("4", "", "", "HKLM\\Soft\\Run"), ("4", "", "", "HKCU\\RUNONCE"), ("4", "", "", "HKLM\\Runner"),
             ("3", "bad.exe", "h1", ""), ("3", "bad.exe", "", "")]
    rows = []
    for i in range(n):
        kind = rng.choices(kinds, [2, 3, 2, 5, 1, 1])[0]
        key = rng.choice([b"busy"] * 8 + [b"a", b"b", None])
        rows.append((rng.randrange(3), i, key, repr((kind, i % 200)).encode(), START + dt.timedelta(minutes=rng.randrange(3000)), *kind, ""))
    return rows, spark.createDataFrame(rows, "partition int, offset long, key binary, value binary, timestamp timestamp, event_type string, "
                                       "action_file_name string, action_file_md5 string, action_register_key_name string, action_register_data string")


def test_silences_survive_a_restart_and_late_messages(spark, tmp_dir):
    hour = dt.timedelta(hours=1)
    times = {b"a": [0, 12, 25, 60], b"b": [0, 50], None: [72]}
    late = {b"b": [11.5, 23.5, 36], b"c": [72]}

    def write(rows, k):
        spark.createDataFrame([(key, None, "t", 0, i, START + h * hour, 0) for key, hs in rows.items() for i, h in enumerate(hs)],
                              "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
            .coalesce(1).write.mode("append").parquet(tmp_dir + "/topic")

    from spindle.sources.topic import read_topic
    for k, rows in enumerate((times, late)):
        write(rows, k)
        J.run_to_completion(J.start_signs_of_life(read_topic(spark, tmp_dir + "/topic", stream=True), tmp_dir + "/table", tmp_dir + "/ck"))
    got = sorted(map(tuple, J.silences_from(read_merged(spark, tmp_dir + "/table", ["host_key", "block"])).collect()), key=str)
    at = lambda h: START + h * hour
    assert got == sorted([("a", at(12), at(25)), ("a", at(25), at(60)), ("b", at(23.5), at(36)), ("b", at(36), at(50)),
                          ("b", at(50), None)], key=str)
