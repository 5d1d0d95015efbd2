"""Plan shapes the jobs rely on for speed at scale."""

import contextlib
import io
import re

from spindle.plans import enrichment as E
from spindle.plans import topic as T


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_header_filter_and_columns_reach_the_scan(spark, data_dir):
    p = plan(E.split_key_value(spark, f"{data_dir}/sf0.001"))
    assert "Not(StringStartsWith(value,key))" in p
    assert read_schemas(p) == ["struct<path:string,line_no:bigint,value:string>"]


def test_enrichment_runs_without_python(spark, data_dir):
    main = E.main_kv(spark, f"{data_dir}/sf0.001")
    p = plan(E.enriched_rows(main, E.lookup_kv(spark, f"{data_dir}/sf0.001")))
    assert "ArrowEval" not in p and "MapInArrow" not in p and "BatchEvalPython" not in p


def tree(text: str) -> list[str]:
    """The operator tree at the top of a formatted plan, one operator per line."""
    return text.split("\n\n")[0].splitlines()


def test_decode_jobs_have_one_python_stage_and_prune_the_topic(spark, data_dir):
    p = plan(T.match_indicators(spark, f"{data_dir}/sf0.001"))
    assert sum("MapInArrow" in line for line in tree(p)) == 1
    for schema in read_schemas(p):
        assert "topic" not in schema and "timestampType" not in schema


def test_prefilter_runs_before_the_decoder(spark, data_dir):
    p = plan(T.match_indicators(spark, f"{data_dir}/sf0.001"))
    lines = tree(p)
    arrow = next(i for i, line in enumerate(lines) if "MapInArrow" in line)
    assert any("Filter" in line for line in lines[arrow + 1:])
    assert "substring(value" in p


def test_dedupe_uses_a_hash_aggregate(spark, data_dir):
    p = plan(T.dedupe_redelivered_messages(spark, f"{data_dir}/sf0.001"))
    assert "HashAggregate" in p and "SortAggregate" not in p
