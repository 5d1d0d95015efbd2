"""Stream jobs run to completion must equal their batch definitions."""

import pytest
from pyspark.sql import functions as F

from spindle.plans import streams as S
from spindle.plans.reference_sql import sql_text
from spindle.streaming import jobs as J

from .compare import duck, duck_rows, spark_rows

EXACT = {
    "read_topic_stream": ("topic_rows", S.read_topic_stream),
    "land_topic_as_parquet": ("landed_events", S.land_topic_as_parquet),
    "asset_last_seen": ("asset_last_seen", S.asset_last_seen),
    "events_per_window_by_type": ("events_per_window_by_type", S.events_per_window_by_type),
    "matches_per_window": ("matches_per_window", S.matches_per_window),
}


def test_filter_stream_rejects_queries_that_drop_a_field(spark, data_dir):
    src = S.topic_stream(spark, f"{data_dir}/sf0.001")
    with pytest.raises(ValueError, match="action_register_data"):
        J.filtered_stream(src, "SELECT event_type, action_file_name, action_file_md5, "
                               "action_register_key_name FROM PCOLLECTION")


def test_user_sql_stream_keys_by_message_time(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = S.stream_sql_user_query(spark, tables)
    want = duck_rows(duck(tables), """
        WITH """ + sql_text("decode_event_payloads").split("WITH", 1)[1].rsplit("SELECT", 1)[0].rstrip().rstrip(",")
        + """
        SELECT encode(CAST(epoch_us(ts) // 1000 AS VARCHAR)) AS key, value FROM events
        WHERE event_type IN ('4', '5') AND contains(action_register_key_name, '\\Run')""")
    assert spark_rows(got) == want


@pytest.mark.parametrize("start", [
    lambda topic, at: J.start_filter_stream(topic, at + "/ck", output=at + "/out", quarantine=at + "/bad"),
    lambda topic, at: J.start_landing(topic, at + "/out", at + "/ck", quarantine=at + "/bad"),
], ids=["filter", "landing"])
def test_one_query_reads_each_message_once(spark, data_dir, tmp_dir, start):
    tables = f"{data_dir}/sf0.001"
    started = start(S.topic_stream(spark, tables), tmp_dir)
    J.run_to_completion(started)
    (query,) = started
    assert sum(p.numInputRows for p in query.recentProgress) == spark.read.parquet(f"{tables}/action_topic.parquet").count()


def test_rule_matching_over_a_stream_equals_the_table(spark, data_dir, tmp_dir):
    from spindle.operators.events import decode_events
    from spindle.operators.indicators import match_rule_table
    from spindle.plans import topic as T
    tables = f"{data_dir}/odd"
    rules = spark.read.parquet(f"{tables}/ioc_patterns.parquet")
    hits = match_rule_table(decode_events(S.topic_stream(spark, tables), "skip"), rules)
    q = (hits.writeStream.format("parquet").option("checkpointLocation", tmp_dir + "/ck")
         .trigger(availableNow=True).start(tmp_dir + "/hits"))
    J.run_to_completion(q)
    assert spark_rows(spark.read.parquet(tmp_dir + "/hits")) == spark_rows(T.ioc_table_matches(spark, tables))


def test_rule_hits_stream_equals_batch(spark, data_dir, tmp_dir):
    from spindle.plans import topic as T
    from spindle.streaming.upserts import read_merged
    tables = f"{data_dir}/odd"
    rules = spark.read.parquet(f"{tables}/ioc_patterns.parquet")
    J.run_to_completion(J.start_rule_hits(S.topic_stream(spark, tables), rules, tmp_dir + "/t", tmp_dir + "/ck"))
    got = J.rule_hits_from(read_merged(spark, tmp_dir + "/t", ["indicator_id", "key"]), rules)
    assert spark_rows(got) == spark_rows(T.ioc_hit_counts(spark, tables))


def test_match_enrichment_stream_equals_batch(spark, data_dir, tmp_dir):
    from spindle.plans import topic as T
    from spindle.plans.tables import lookup_kv
    tables = f"{data_dir}/odd"
    J.run_to_completion(J.start_match_enrichment(S.topic_stream(spark, tables), lookup_kv(spark, tables),
                                                 tmp_dir + "/out", tmp_dir + "/ck"))
    got = spark.read.parquet(tmp_dir + "/out")
    assert spark_rows(got) == spark_rows(T.enrich_matches_with_lookup(spark, tables))


def test_window_counts_with_a_generous_watermark_equal_batch(spark, data_dir, tmp_dir):
    from spindle.plans import topic as T
    from spindle.streaming.upserts import read_merged
    tables = f"{data_dir}/sf0.001"
    J.run_to_completion(J.start_window_counts(S.topic_stream(spark, tables), tmp_dir + "/t", tmp_dir + "/ck",
                                              watermark="30 days"))
    got = read_merged(spark, tmp_dir + "/t", ["window_start", "window_end", "event_type"])
    assert spark_rows(got) == spark_rows(T.events_per_window_by_type_batch(spark, tables))


def test_a_watermark_evicts_old_windows(spark, data_dir, tmp_dir):
    query = J.start_window_counts(S.topic_stream(spark, f"{data_dir}/sf0.001"), tmp_dir + "/t", tmp_dir + "/ck",
                                  watermark="10 minutes")
    J.run_to_completion(query)
    assert sum(p["stateOperators"][0]["numRowsRemoved"] for p in query.recentProgress if p["stateOperators"]) > 0


def test_a_topic_without_readable_messages_gives_no_rows(spark, data_dir, tmp_dir):
    from pyspark.sql import functions as F

    from spindle.plans import topic as T
    topic = spark.read.parquet(f"{data_dir}/sf0.001/action_topic.parquet").limit(20)
    topic.withColumn("value", F.lit(None).cast("binary")).withColumn("key", F.lit(None).cast("binary")) \
        .write.parquet(tmp_dir + "/action_topic.parquet")
    for job in (S.matches_per_window, S.events_per_window_by_type, S.land_topic_as_parquet, S.asset_last_seen,
                S.filter_indicator_stream, T.decode_event_payloads, T.filter_indicator_batch):
        assert job(spark, tmp_dir).collect() == [], job.__name__
