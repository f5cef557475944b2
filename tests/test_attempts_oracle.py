"""Attempt-log jobs agree with their direct reference SQL."""

from __future__ import annotations

import pytest

from civicworks.operators import attempts as A
from civicworks.plans import attempts as jobs
from civicworks.plans import attempts_sql as ref
from civicworks.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    "response_classification", "error_classification", "final_outcomes", "run_summary",
    "outcomes_by_client", "outcomes_by_route", "client_health", "route_health",
    "recent_error_counts", "throttle_latch",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    cols, rows = duck_rows(tables, getattr(ref, name.upper()))
    assert_same_rows(getattr(jobs, name)(spark, tables), cols, rows)


@pytest.mark.parametrize("chunk", [31, 45, 3600])
def test_chunked_scans_do_not_depend_on_chunk_size(spark, sf001, chunk):
    log = read_table(spark, sf001, "fetch_attempts")
    base_recent = A.recent_errors(log).collect()
    base_latch = A.throttle_latch(log).collect()
    assert sorted(A.recent_errors(log, chunk_seconds=chunk).collect()) == sorted(base_recent)
    assert sorted(A.throttle_latch(log, chunk_seconds=chunk).collect(), key=str) == sorted(base_latch, key=str)
