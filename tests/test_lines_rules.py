"""Parsing, header and join rules on small hand-built inputs."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindle.operators.joins import cogroup, lookup_join_nested
from spindle.operators.lines import extract_key_value, rejected_lines
from spindle.plans.enrichment import enrich_files, enriched_rows
from spindle.sources.lines import read_text_lines


def lines(spark, values, path="f.txt"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)], "path string, line_no long, value string")


SAMPLE = ["key,val1,val2,val3,val4", "1,row1val1,row1val2,row1val3,row1val4", "2,row2val1,row2val2,row2val3,row2val4"]


def test_sample_output(spark):
    main = extract_key_value(lines(spark, SAMPLE))
    rows = sorted(r.row for r in enriched_rows(main, main).collect())
    assert rows == ["1, [row1val1,row1val2,row1val3,row1val4],row1val1,row1val2,row1val3,row1val4",
                    "2, [row2val1,row2val2,row2val3,row2val4],row2val1,row2val2,row2val3,row2val4"]


PARSE = [
    ("1,a,b,c,d", ("1", "a,b,c,d")),
    ("1,a,b,c,d,e", ("1", "a,b,c,d")),
    ("1,a,b,c", None),
    ("1,a,b,c,", None),
    ("1,a,b,c,,", None),
    ("1,a,b,c,,e", ("1", "a,b,c,")),
    ("1,,,,d", ("1", ",,,d")),
    (",a,b,c,d", ("", "a,b,c,d")),
    ('1,"a,b",c,d,e', ("1", '"a,b",c,d')),
    ("01,a,b,c,d", ("01", "a,b,c,d")),
    (",,,,", None),
    ("", None),
    ("keyboard,a,b,c,d", "header"),
    ("Key,val1,val2,val3,val4", ("Key", "val1,val2,val3,val4")),
    (" 1,a,b,c,d\t", (" 1", "a,b,c,d\t")),
]


@pytest.mark.parametrize("line,expected", PARSE)
def test_parse_rule(spark, line, expected):
    df = lines(spark, [line])
    got = [(r.key, r.val) for r in extract_key_value(df).collect()]
    rejected = rejected_lines(df).collect()
    if expected is None:
        assert got == [] and len(rejected) == 1
    elif expected == "header":
        assert got == [] and rejected == []
    else:
        assert got == [expected] and rejected == []


@pytest.mark.parametrize("line,count", [("1,a,b,c", 4), ("1,a,b,c,", 4), ("1,a,b,c,,,", 4), (",,,,", 0), ("", 1)])
def test_rejected_field_counts(spark, line, count):
    assert [r.fields for r in rejected_lines(lines(spark, [line])).collect()] == [count]


def test_join_cardinality(spark):
    main = extract_key_value(lines(spark, ["1,a,b,c,d", "1,e,f,g,h", "2,a,b,c,d", "2,a,b,c,d", "3,m,m,m,m",
                                           ",n,n,n,n", "01,z,z,z,z"]))
    lookup = extract_key_value(lines(spark, ["1,p,q,r,s", "1,t,u,v,w", "2,p,q,r,s", "4,p,q,r,s", ",p,q,r,s"]))
    rows = sorted(r.row for r in enriched_rows(main, lookup).collect())
    assert rows == sorted(["1, [a,b,c,d, e,f,g,h],p,q,r,s", "1, [a,b,c,d, e,f,g,h],t,u,v,w",
                           "2, [a,b,c,d, a,b,c,d],p,q,r,s", "4, [],p,q,r,s", ", [n,n,n,n],p,q,r,s"])
    groups = {r.key: (r.main_vals, r.lookup_vals) for r in cogroup(main, lookup).collect()}
    assert len(groups) == 6
    assert groups["3"] == (["m,m,m,m"], []) and groups["4"] == ([], ["p,q,r,s"])
    assert groups["01"] == (["z,z,z,z"], [])


def test_nested_join_keeps_every_lookup_row(spark):
    main = extract_key_value(lines(spark, ["1,a,b,c,d"]))
    lookup = extract_key_value(lines(spark, ["1,p,q,r,s", "1,p,q,r,s", "9,x,x,x,x"]))
    got = sorted((r.key, tuple(r.main_vals)) for r in lookup_join_nested(main, lookup).collect())
    assert got == [("1", ("a,b,c,d",)), ("1", ("a,b,c,d",)), ("9", ())]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    src = spark.read.parquet(f"{data_dir}/sf0.001/main_text.parquet")
    lk = spark.read.parquet(f"{data_dir}/sf0.001/lookup_text.parquet")
    a = enriched_rows(extract_key_value(src), extract_key_value(lk))
    b = enriched_rows(extract_key_value(src.repartition(13)), extract_key_value(lk.repartition(3)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_text_files_round_trip(spark, tmp_dir):
    """Blank lines, tabs, quotes and carriage returns survive; only LF ends a line."""
    root = os.path.join(tmp_dir, "scans")
    os.makedirs(os.path.join(root, "d1"))
    files = {"d1/a.txt": ["key,x,y,z,w", "", "1,\"q\",b\tc,d,e", "2,a,b,c,d\r"], "b.txt": ["", "3,a,b,c,d"]}
    for rel, vals in files.items():
        with open(os.path.join(root, rel), "wb") as f:
            f.write("\n".join(vals).encode())
    got = sorted((r.path, r.value) for r in read_text_lines(spark, root).collect())
    assert got == sorted((p, v) for p, vals in files.items() for v in vals)


def test_enrich_files_from_text_to_text(spark, tmp_dir):
    for name, vals in (("main", SAMPLE + ["1,short"]), ("lookup", SAMPLE)):
        os.makedirs(os.path.join(tmp_dir, name))
        with open(os.path.join(tmp_dir, name, "part.txt"), "w") as f:
            f.write("\n".join(vals))
    out = os.path.join(tmp_dir, "out")
    enrich_files(spark, os.path.join(tmp_dir, "main", "*.txt"), os.path.join(tmp_dir, "lookup", "*.txt"), out,
                 fmt="text", input_format="text", rejects=os.path.join(tmp_dir, "rejected"))
    got = sorted(spark.read.text(out).collect())
    assert [r.value for r in got][0].startswith("1, [row1val1")
    assert spark.read.parquet(os.path.join(tmp_dir, "rejected")).select("value").collect()[0].value == "1,short"


def test_output_location_is_required(spark):
    with pytest.raises(ValueError):
        enrich_files(spark, "a", "b", "")


def test_parquet_row_column_is_required(spark, tmp_dir):
    import pyarrow.parquet as pq
    main = extract_key_value(lines(spark, SAMPLE))
    out = os.path.join(tmp_dir, "rows")
    enriched_rows(main, main).write.parquet(out)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    field = pq.read_schema(os.path.join(out, files[0])).field("row")
    assert not field.nullable and str(field.type) == "string"
    assert spark.read.parquet(out).where(F.col("row").isNull()).count() == 0


def test_any_line_end_gives_the_same_lines(spark, tmp_dir):
    from spindle.sources.lines import read_lines
    text = "1,a,b,c,d\n1,a,b,c,\n\nkey,x,y,z,w\n2,e,f,g,h\n"  # made up for the test
    found = []
    for name, end in (("lf", "\n"), ("crlf", "\r\n"), ("cr", "\r")):
        with open(os.path.join(tmp_dir, name + ".txt"), "wb") as f:
            f.write(text.replace("\n", end).encode())
        df = read_lines(spark, os.path.join(tmp_dir, name + ".txt"), "text")
        found.append((sorted(r.val for r in extract_key_value(df).collect()), rejected_lines(df).count()))
    assert found == [(["a,b,c,d", "e,f,g,h"], 2)] * 3


_field = st.sampled_from(["", "a", "b", "key", "1", "01", " 1", "x y"])
_line = st.lists(_field, min_size=0, max_size=7).map(",".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(_line, max_size=30), st.lists(_line, max_size=15))
def test_join_cardinalities(spark, main_values, lookup_values):
    main = extract_key_value(lines(spark, main_values))
    lookup = extract_key_value(lines(spark, lookup_values))
    n_main, n_lookup = main.count(), lookup.count()
    assert lookup_join_nested(main, lookup).count() == n_lookup
    groups = cogroup(main, lookup).collect()
    assert sum(len(g.main_vals) for g in groups) == n_main
    assert sum(len(g.lookup_vals) for g in groups) == n_lookup
    assert len(groups) == main.select("key").union(lookup.select("key")).distinct().count()


def _plain_split(line):
    """Java-style split on ',': trailing empty fields dropped; the empty line is one field."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=",ak ey\t\"K1é", max_size=14), min_size=1, max_size=40))
def test_parsing_equals_a_plain_split(spark, values):
    df = lines(spark, values)
    got_valid = sorted((r.line_no, r.key, r.val) for r in extract_key_value(df, keep=["line_no"]).collect())
    got_rejected = sorted((r.line_no, r.fields) for r in rejected_lines(df).collect())
    want_valid, want_rejected = [], []
    for i, v in enumerate(values, start=1):
        if v.startswith("key"):
            continue
        parts = _plain_split(v)
        if len(parts) >= 5:
            want_valid.append((i, parts[0], ",".join(parts[1:5])))
        else:
            want_rejected.append((i, len(parts)))
    assert got_valid == sorted(want_valid)
    assert got_rejected == sorted(want_rejected)


def _plain_normalize(key):
    trimmed = key.strip(" \t").lower()
    unpadded = trimmed.lstrip("0")
    return "0" if unpadded == "" and trimmed != "" else unpadded


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=" \t0012aBk", max_size=8), min_size=1, max_size=50))
def test_key_normalization_equals_its_definition(spark, keys):
    from spindle.functions.lines import normalize_key
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = [r.n for r in df.select(normalize_key("key").alias("n")).collect()]
    assert got == [_plain_normalize(k) for k in keys]
