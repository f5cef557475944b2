"""Work-type samples agree with their reference SQL, and the written layout holds every sample."""

from __future__ import annotations

import os
import tempfile

import pytest

from civicworks.operators import sampling
from civicworks.plans import sampling as jobs
from civicworks.plans import sampling_sql as ref
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_samples_match_reference_sql_and_layout(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    out = os.path.join(tempfile.mkdtemp(prefix="samples-"), "layout")
    samples = jobs.work_type_samples(spark, tables, out_dir=out)
    cols, rows = duck_rows(tables, ref.WORK_TYPE_SAMPLES)
    assert_same_rows(samples, cols, rows)
    written = spark.read.json(out)
    assert written.count() == samples.count()
    want = {(r.infra_dir, r.work_dir, r.contractId) for r in samples.collect()}
    got = {(r.infra_dir, r.work_dir, r.contractId) for r in written.select("infra_dir", "work_dir", "contractId").collect()}
    assert got == want


def test_samples_without_an_id_hold_their_work_type(spark):
    """Made-up contracts that all lack an id."""
    rows = [(i, "Unknown", "Roads", [(kind,)]) for i, kind in enumerate(["Paving", "Drains", "Lights"])]
    contracts = spark.createDataFrame(rows, "doc_id long, contractId string, infraType string, components array<struct<typeOfWork: string>>")
    written = sampling.sample_documents(sampling.work_type_samples(contracts), contracts).collect()
    assert len(written) == 3 and all(f'"typeOfWork":"{r.work_dir}"' in r.document for r in written)
