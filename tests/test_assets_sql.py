"""Asset cross-reference jobs against their reference SQL."""

import pytest

from spindle.plans import assets as A
from spindle.plans.reference_sql import sql_text

from .compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["scan_lines_matching_indicators", "asset_activity_overview",
                                  "inventory_site_moves", "late_scan_observations",
                                  "hash_first_seen_across_sources"])
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    tables = f"{data_dir}/{scale}"
    assert_same(getattr(A, name)(spark, tables), duck(tables), sql_text(name), f"{name}@{scale}")
