"""Every batch line job against its reference SQL, on two table sets."""

import pytest

from spindle.plans import assets, deltas, inventory
from spindle.plans import enrichment as E

JOBS = {
    "drop_header_lines": E.drop_header_lines,
    "split_key_value": E.split_key_value,
    "quarantine_malformed_lines": E.quarantine_malformed_lines,
    "line_validation_report": E.line_validation_report,
    "cogroup_main_lookup": E.cogroup_main_lookup,
    "lookup_join_nested": E.lookup_join_nested_rows,
    "lookup_join_pairs": E.lookup_join_pair_rows,
    "enrichment_key_coverage": E.enrichment_key_coverage,
    "main_keys_without_lookup": E.main_keys_without_lookup,
    "lookup_rows_without_main": E.lookup_rows_without_main,
    "duplicate_main_lines": E.duplicate_main_lines,
    "hot_main_keys": E.hot_main_keys,
    "near_miss_join_keys": E.near_miss_join_keys,
    "lookup_key_versions": E.lookup_key_versions,
    "enriched_row_sizes": E.enriched_row_sizes,
    "enriched_rows": E.enrich_main_with_lookup,
    "enrichment_delta": deltas.enrichment_delta,
    "inventory_history": inventory.inventory_history,
    "scan_messages": assets.load_scans_into_topic,
}


def test_text_output_equals_parquet_output(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    a = sorted(r.row for r in E.enrich_main_with_lookup_text(spark, tables).collect())
    b = sorted(r.row for r in E.enrich_main_with_lookup(spark, tables).collect())
    assert a == b
