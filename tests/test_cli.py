"""The command-line entry runs the jobs end to end."""

import json
import os

from spindle.cli import main

SAMPLE = "key,val1,val2,val3,val4\n1,row1val1,row1val2,row1val3,row1val4\n2,row2val1,row2val2,row2val3,row2val4"


def test_enrich_then_load_and_filter(spark, tmp_dir):
    for name in ("main", "lookup"):
        os.makedirs(os.path.join(tmp_dir, name))
        with open(os.path.join(tmp_dir, name, "part.csv"), "w") as f:
            f.write(SAMPLE)
    out = os.path.join(tmp_dir, "enriched")
    main(["enrich", "--main", os.path.join(tmp_dir, "main", "*.csv"), "--lookup",
          os.path.join(tmp_dir, "lookup", "*.csv"), "--output", out, "--format", "text"])
    assert sorted(r.value for r in spark.read.text(out).collect()) == [
        "1, [row1val1,row1val2,row1val3,row1val4],row1val1,row1val2,row1val3,row1val4",
        "2, [row2val1,row2val2,row2val3,row2val4],row2val1,row2val2,row2val3,row2val4"]

    topic = os.path.join(tmp_dir, "topic")
    main(["load-topic", "--n", "50", "--partitions", "2", "--output", topic])
    loaded = spark.read.parquet(topic).selectExpr("key", "value", "0 AS partition", "cast(0 AS bigint) AS offset",
                                                  "current_timestamp() AS timestamp", "'t' AS topic",
                                                  "0 AS timestampType")
    src = os.path.join(tmp_dir, "as-topic")
    loaded.write.parquet(src)
    matched = os.path.join(tmp_dir, "matched")
    main(["filter-stream", "--source", src, "--checkpoint", os.path.join(tmp_dir, "ck"), "--output", matched])
    assert spark.read.parquet(matched).count() == 50


def test_filter_batch_over_ranges(spark, data_dir, tmp_dir):
    from spindle.plans.topic import replay_ranges
    topic = f"{data_dir}/odd/action_topic.parquet"
    bounds = {r.partition: (r.lo, r.hi) for r in spark.read.parquet(topic).groupBy("partition")
              .agg({"offset": "min"}).withColumnRenamed("min(offset)", "lo")
              .join(spark.read.parquet(topic).groupBy("partition").agg({"offset": "max"})
                    .withColumnRenamed("max(offset)", "hi"), "partition").collect()}
    ranges = {p: (lo, (lo + hi) // 2) for p, (lo, hi) in list(bounds.items())[:3]}
    out = os.path.join(tmp_dir, "replayed")
    main(["filter-batch", "--source", topic, "--output", out,
          "--ranges", json.dumps({str(p): list(r) for p, r in ranges.items()})])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in replay_ranges(spark, topic, ranges, os.path.join(tmp_dir, "lib")).collect())
    assert got == want and len(got) > 0
    assert all(ranges[r[0]][0] <= r[1] < ranges[r[0]][1] for r in got)


def test_land_writes_every_readable_message_by_day(spark, data_dir, tmp_dir):
    from spindle.operators.events import decode_events
    topic = f"{data_dir}/sf0.001/action_topic.parquet"
    out, bad = os.path.join(tmp_dir, "events"), os.path.join(tmp_dir, "bad")
    main(["land", "--source", topic, "--checkpoint", os.path.join(tmp_dir, "ck"), "--output", out,
          "--quarantine", bad])
    raw = spark.read.parquet(topic)
    readable = decode_events(raw, "skip").count()
    landed = spark.read.parquet(out)
    assert landed.count() == readable and "day" in landed.columns
    assert spark.read.parquet(bad).count() == raw.count() - readable


def test_report_runs_a_named_job(spark, data_dir, tmp_dir):
    from spindle.plans.enrichment import hot_main_keys
    out = os.path.join(tmp_dir, "hot")
    main(["report", "hot_main_keys", "--tables", f"{data_dir}/sf0.001", "--output", out])
    assert sorted(spark.read.parquet(out).collect()) == sorted(hot_main_keys(spark, f"{data_dir}/sf0.001").collect())


def test_every_listed_report_is_a_job():
    from spindle.cli import _reports
    jobs = _reports()
    assert len(jobs) >= 40 and all(callable(f) for f in jobs.values())
