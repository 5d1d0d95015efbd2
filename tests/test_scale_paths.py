"""Operators that spread or cut their work give the same rows as plain versions."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindle.operators.indicators import match_rule_table
from spindle.operators.ranking import top_k_per_group
from spindle.operators.sequence import max_before
from spindle.schemas import EVENT_FIELDS


def test_chunked_max_before_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = [(p, o, rnd.randint(0, 50)) for p in range(3) for o in rnd.sample(range(100, 400), 60)]
    df = spark.createDataFrame(rows, "partition int, offset long, v long")
    got = {(r.partition, r.offset): r.max_before for r in max_before(df, "v", chunk=17).collect()}
    for p, o, _ in rows:
        earlier = [v for q, o2, v in rows if q == p and o2 < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)


def test_spread_top_k_equals_plain_top_k(spark):
    rnd = random.Random(3)
    rows = [("g" + str(rnd.randint(0, 2)), "n" + str(i), rnd.randint(1, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, name string, c long")
    order = [F.col("c").desc(), F.col("name").asc()]
    a = sorted(top_k_per_group(df, ["g"], order, 10).collect())
    b = sorted(top_k_per_group(df, ["g"], order, 10, spread_by="name", buckets=7).collect())
    assert a == b and len(a) == 30


# Made-up rules and events for the test; the backslash rules check that backslash is literal.
RULES = [
    (1, "3", "action_file_name", "bad.exe"), (2, "3", "action_file_name", "bad.exe"),
    (3, "3", "action_file_name", "%.scr"), (4, "4", "action_register_key_name", "HKLM\\Run"),
    (5, "4", "action_register_key_name", "HK__\\%"), (6, "3", "action_file_md5", ""),
    (7, "3", "action_file_name", "BAD.EXE"), (8, "6", "action_file_name", "%"),
    (9, "3", "no_such_field", "%"),
]
EVENTS = [
    (1, "3", "bad.exe", "", "", ""), (2, "3", "x.scr", "abc", "", ""), (3, "4", "", "", "HKLM\\Run", ""),
    (4, "4", "", "", "HKCU\\Software", ""), (5, "4", "", "", "HKLMxRun", ""), (6, "6", "", "", "", ""),
    (7, "3", "BAD.EXE ", "1", "", ""), (8, "03", "bad.exe", "", "", ""),
]
EXPECTED = {(1, 1), (1, 2), (1, 6), (2, 3), (3, 4), (3, 5), (4, 5), (6, 8)}


def test_rule_matching(spark):
    events = spark.createDataFrame(EVENTS, "offset long, " + ", ".join(f"{f} string" for f in EVENT_FIELDS))
    rules = spark.createDataFrame(RULES, "indicator_id long, event_type string, field string, pattern string")
    got = {(r.offset, r.indicator_id) for r in match_rule_table(events, rules, ["offset"]).collect()}
    assert got == EXPECTED


def test_position_code_orders_and_round_trips(spark):
    from spindle.operators.positions import position_code, position_offset, position_partition
    rows = [(2147483647, 9223372036854775807), (0, 0), (3, 5), (2147483647, 0), (0, 9223372036854775807), (3, 4)]
    df = spark.createDataFrame(rows, "partition int, offset long").select(position_code().alias("c"))
    back = df.select(position_partition("c").alias("p"), position_offset("c").alias("o"))
    assert [tuple(r) for r in back.collect()] == rows
    codes = [r.c for r in df.collect()]
    assert sorted(range(len(rows)), key=lambda i: codes[i]) == sorted(range(len(rows)), key=lambda i: rows[i])


def test_blocked_inclusive_trailing_sum_per_group_equals_brute_force(spark):
    from spindle.operators.sequence import trailing_sum
    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 5000), rnd.randint(1, 9)) for g in ("a", "b") for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = sorted((r.g, r.t, r.v, r.s) for r in trailing_sum(df, "t", "v", span=300, out="s", block=1000,
                                                             partition_by=["g"], include_current=True).collect())
    want = sorted((g, t, v, sum(v2 for g2, t2, v2 in rows if g2 == g and t - 300 <= t2 <= t)) for g, t, v in rows)
    assert got == want


def _like(value, pattern):
    """Plain LIKE: % any run, _ one character, everything else literal (backslash too)."""
    import re
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, flags=re.S) is not None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab%_\\.", max_size=5), min_size=1, max_size=8),
       st.lists(st.text(alphabet="ab\\._", max_size=6), min_size=1, max_size=12))
def test_rule_matching_equals_plain_like(spark, patterns, values):
    rules = spark.createDataFrame([(i, "3", "action_file_name", p) for i, p in enumerate(patterns)],
                                  "indicator_id long, event_type string, field string, pattern string")
    events = spark.createDataFrame([(j, "3", v, "", "", "") for j, v in enumerate(values)],
                                   "offset long, " + ", ".join(f"{f} string" for f in EVENT_FIELDS))
    got = sorted((r.offset, r.indicator_id) for r in match_rule_table(events, rules, ["offset"]).collect())
    want = sorted((j, i) for j, v in enumerate(values) for i, p in enumerate(patterns) if _like(v, p))
    assert got == want


def test_many_wildcard_rules_give_the_rows_of_like(spark):
    # Made-up names; every tenth rule has several wildcards.
    rnd = random.Random(11)
    letters = "abcdefgh"
    def word(n):
        return "".join(rnd.choice(letters) for _ in range(n))
    patterns = [f"{word(2)}%{word(2)}_%" if i % 10 == 0 else f"%{word(6)}" if i % 2 else f"{word(5)}_{word(1)}%" for i in range(50_000)]
    patterns += ["%", "_", "%a_", ""]
    values = [word(rnd.randrange(12)) for _ in range(40)]
    rules = spark.createDataFrame([(i, "3", "action_file_name", p) for i, p in enumerate(patterns)],
                                  "indicator_id long, event_type string, field string, pattern string")
    events = spark.createDataFrame([(j, "3", v, "", "", "") for j, v in enumerate(values)],
                                   "offset long, " + ", ".join(f"{f} string" for f in EVENT_FIELDS))
    found = match_rule_table(events, rules, ["offset"])
    got = sorted((r.offset, r.indicator_id) for r in found.collect())
    compiled = [re.compile("".join(".*" if c == "%" else "." if c == "_" else c for c in p)) for p in patterns]
    assert got == sorted((j, i) for j, v in enumerate(values) for i, p in enumerate(compiled) if p.fullmatch(v))
    assert len(found._jdf.queryExecution().toString()) < 20_000 and len(got) > 100


def test_exact_rules_need_no_broadcast_and_no_common_key(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = spark.range(3000).selectExpr("id AS offset", "'3' AS event_type", "if(id < 5, 'bad.exe', concat('f', id)) AS action_file_name",
                                              "'' AS action_file_md5", "'' AS action_register_key_name", "'' AS action_register_data")
        rules = spark.createDataFrame([(1, "3", "action_file_name", "bad.exe"), (2, "3", "action_file_name", "%.exe")],
                                      "indicator_id long, event_type string, field string, pattern string")
        found = match_rule_table(events, rules, ["offset"])
        assert sorted((r.offset, r.indicator_id) for r in found.collect()) == [(i, k) for i in range(5) for k in (1, 2)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
