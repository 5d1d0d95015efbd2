"""One key holding a third of all scan lines: results stay exact on every path.

The lines are made up for the test: key ``hot`` on every third line, 40 other
keys on the rest, a few odd lines (short, blank, header-like) mixed in.
"""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spindle.operators.joins import lookup_join_pairs
from spindle.operators.lines import extract_key_value


def made_up_lines(n=3000):
    main = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{i % 40}"
        main.append(("scan.txt", i + 1, f"{key},f{i % 17}.exe,{i:032x},{i % 6 + 1},2026-11-02"))
    main += [("scan.txt", n + 1, "hot,short"), ("scan.txt", n + 2, ""), ("scan.txt", n + 3, "keyhot,a,b,c,d")]
    lookup = [("inv.txt", 1, "hot,host-a,site-1,win11,team"), ("inv.txt", 2, "hot,host-a,site-2,win11,team"),
              ("inv.txt", 3, "k1,host-b,site-1,win11,team"), ("inv.txt", 4, "k99,host-c,site-1,win11,team")]
    return main, lookup


@pytest.fixture()
def hot_inputs(spark):
    main, lookup = made_up_lines()
    schema = "path string, line_no long, value string"
    return (extract_key_value(spark.createDataFrame(main, schema), keep=["path", "line_no"]),
            extract_key_value(spark.createDataFrame(lookup, schema), keep=["path", "line_no"]))


def brute(main_rows, lookup_rows):
    m = defaultdict(list)
    for r in main_rows:
        m[r.key].append(r)
    return m


def test_pairs_are_exact(spark, hot_inputs):
    main, lookup = hot_inputs
    mk = main.select(F.col("path").alias("mp"), F.col("line_no").alias("ml"), "key", F.col("val").alias("mv"))
    lk = lookup.select(F.col("path").alias("lp"), F.col("line_no").alias("ll"), "key", F.col("val").alias("lv"))
    got = Counter(tuple(r) for r in lookup_join_pairs(mk, lk, "key")
                  .select("key", "ml", "ll").collect())
    by_key = brute(main.collect(), [])
    want = Counter((r.key, m.line_no, r.line_no) for r in lookup.collect() for m in by_key.get(r.key, []))
    assert got == want
    assert sum(v for (k, _, _), v in got.items() if k == "hot") == 2 * 1000


def test_row_sizes_and_coverage_are_exact(spark, tmp_dir):
    from spindle.plans import enrichment as E
    main, lookup = made_up_lines()
    schema = "path string, line_no long, value string"
    spark.createDataFrame(main, schema).write.parquet(tmp_dir + "/main_text.parquet")
    spark.createDataFrame(lookup, schema).write.parquet(tmp_dir + "/lookup_text.parquet")
    by_key = defaultdict(list)
    for _, _, v in main:
        parts = v.rstrip(",").split(",")
        if not v.startswith("key") and len(parts) >= 5:
            by_key[parts[0]].append(",".join(parts[1:5]))
    want_sizes = {}
    for path, line_no, v in lookup:
        parts = v.split(",")
        row = parts[0] + ", [" + ", ".join(sorted(by_key[parts[0]])) + "]," + ",".join(parts[1:5])
        want_sizes[(path, line_no)] = (len(by_key[parts[0]]), len(row.encode()))
    got_sizes = {(r.path, r.line_no): (r.main_count, r.row_bytes) for r in E.enriched_row_sizes(spark, tmp_dir).collect()}
    assert got_sizes == want_sizes
    cov = {r.key: (r.main_lines, r.lookup_lines, r.coverage) for r in E.enrichment_key_coverage(spark, tmp_dir).collect()}
    assert cov["hot"] == (1000, 2, "both") and cov["k99"] == (0, 1, "lookup_only") and cov["k2"][2] == "main_only"
    top = E.hot_main_keys(spark, tmp_dir).orderBy("rank").first()
    assert (top.key, top.main_lines) == ("hot", 1000) and abs(top.share - 1000 / 3000) < 1e-12


def test_row_sizes_count_scan_lines_before_shuffling_them(spark, data_dir):
    from spindle.plans.enrichment import enriched_row_sizes
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = enriched_row_sizes(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "partial_count" in plan and plan.count("Join") == 1
