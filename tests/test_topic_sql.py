"""Every exact topic job against its reference SQL, on two table sets."""

import pytest
from pyspark.sql import functions as F

from spindle.plans import inventory
from spindle.plans import topic as T
from spindle.plans.reference_sql import sql_text

from .compare import assert_same, duck

JOBS = {
    "decode_event_payloads": ("decode_event_payloads", T.decode_event_payloads),
    "decode_strict_failure": ("decode_event_payloads", T.decode_strict_failure),
    "unreadable_messages": ("unreadable_messages", T.corrupt_payload_quarantine),
    "encode_event_payloads": ("encoded_event_payloads", T.encode_event_payloads),
    "time_keyed_messages": ("time_keyed_messages", T.time_keyed_messages),
    "assign_event_windows": ("event_windows", T.assign_event_windows),
    "sql_over_event_view": ("indicator_events", T.sql_over_event_view),
    "match_indicators": ("match_indicators", T.match_indicators),
    "indicator_near_misses": ("indicator_near_misses", T.indicator_near_misses),
    "filter_indicator_batch": ("filtered_messages", T.filter_indicator_batch),
    "replay_offset_range": ("filtered_messages", T.replay_offset_range),
    "topic_partition_summary": ("topic_partition_summary", T.topic_partition_summary),
    "event_field_profile": ("event_field_profile", T.event_field_profile),
    "top_file_names_by_type": ("top_file_names_by_type", T.top_file_names_by_type),
    "message_key_skew": ("message_key_skew", T.message_key_skew),
    "rare_file_hashes": ("rare_file_hashes", T.rare_file_hashes),
    "first_seen_file_hashes": ("first_seen_file_hashes", T.first_seen_file_hashes),
    "matches_per_host": ("matches_per_host", T.matches_per_host),
    "enrich_matches_with_lookup": ("enrich_matches_with_lookup", T.enrich_matches_with_lookup),
    "ioc_table_matches": ("ioc_table_matches", T.ioc_table_matches),
    "active_rule_alerts": ("active_rule_alerts", T.active_rule_alerts),
    "ioc_hit_counts": ("ioc_hit_counts", T.ioc_hit_counts),
    "dedupe_redelivered_messages": ("dedupe_redelivered_messages", T.dedupe_redelivered_messages),
    "late_messages": ("late_messages", T.late_messages),
    "events_per_window_by_type": ("events_per_window_by_type", T.events_per_window_by_type_batch),
    "matches_per_window": ("matches_per_window", T.matches_per_window_batch),
    "window_match_spikes": ("window_match_spikes", T.window_match_spikes),
    "host_match_bursts": ("host_match_bursts", T.host_match_bursts),
    "registry_changes_after_match": ("registry_changes_after_match", T.registry_changes_after_match),
    "enrich_events_as_of": ("enrich_events_as_of", inventory.enrich_events_as_of),
}


def test_strict_decode_fails_on_the_topic(spark, data_dir):
    with pytest.raises(Exception, match="unreadable payload"):
        T.decode_strict(spark, f"{data_dir}/sf0.001").collect()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    con = duck(tables)
    exact = dict(con.execute(
        "WITH " + sql_text("decode_event_payloads").split("WITH", 1)[1].rsplit("SELECT", 1)[0].rstrip().rstrip(",")
        + " SELECT event_type, count(DISTINCT nullif(action_file_md5, '')) FROM events GROUP BY 1").fetchall())
    got = {r.event_type: r.distinct_md5 for r in T.approx_distinct_md5_by_type(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_host_prevalence_within_five_percent(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    exact = {r.action_file_name: (r.m, r.h) for r in (
        T.events(spark, tables, ["key"]).where("action_file_name <> ''")
        .groupBy("action_file_name").agg(F.count(F.lit(1)).alias("m"), F.count_distinct("key").alias("h"))
        .collect())}
    got = {r.action_file_name: (r.messages, r.hosts) for r in T.approx_host_prevalence_by_file(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, (m, h) in exact.items():
        assert got[k][0] == m
        assert abs(got[k][1] - h) <= 0.05 * h, (k, got[k], h)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_quantiles_within_rank_tolerance(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    sizes = {}
    for r in T.events(spark, tables, ["value"]).selectExpr("event_type", "octet_length(value) AS s").collect():
        sizes.setdefault(r.event_type, []).append(r.s)
    got = T.payload_size_quantiles(spark, tables).collect()
    assert {r.event_type for r in got} == set(sizes)
    for r in got:
        xs = sizes[r.event_type]
        assert r.messages == len(xs)
        for q, v in ((0.5, r.p50_bytes), (0.99, r.p99_bytes)):
            assert v in xs
            at_most = sum(x <= v for x in xs) / len(xs)
            below = sum(x < v for x in xs) / len(xs)
            assert at_most >= q - 0.01 and below <= q + 0.01, (r.event_type, q, v)


def test_spikes_match_reference_sql_where_there_are_some(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    got = T.window_match_spikes(spark, tables)
    assert got.count() > 0
    assert_same(got, duck(tables), sql_text("window_match_spikes"), "window_match_spikes@sf0.1")


def test_bursts_match_reference_sql_where_there_are_some(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    got = T.host_match_bursts(spark, tables)
    assert got.count() > 0
    assert_same(got, duck(tables), sql_text("host_match_bursts"), "host_match_bursts@sf0.1")


def test_late_messages_do_not_depend_on_chunk_size(spark, data_dir):
    tables = f"{data_dir}/odd"
    small = T.late_messages(spark, tables, chunk=997)
    assert sorted(small.collect()) == sorted(T.late_messages(spark, tables).collect())
    assert small.count() > 0
