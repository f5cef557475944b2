"""Profile jobs agree with their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from civicworks.plans import profile as jobs
from civicworks.plans import profile_sql as ref
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    "by_infra_type", "by_work_type", "by_region", "by_province", "by_year", "infra_by_work",
    "region_by_province", "region_by_infra", "region_by_year", "year_by_infra", "year_by_work",
    "year_by_region", "year_by_province", "year_infra_pivot", "top_pairs", "top_infra_by_region",
    "peak_year_by_region", "top_infra_by_year", "coverage_summary", "explode_components",
    "work_to_infra", "contract_cardinalities", "safe_names", "first_component_and_winner",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    cols, rows = duck_rows(tables, getattr(ref, name.upper()))
    assert_same_rows(getattr(jobs, name)(spark, tables), cols, rows)
