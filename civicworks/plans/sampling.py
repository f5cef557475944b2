"""Sampling job: example contracts per work type, written in an infra-type / work-type layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicworks.operators import sampling
from civicworks.session import work_dir
from civicworks.sources.documents import current_contracts
from civicworks.sources.tables import read_table


def work_type_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      per_type: int = 10) -> DataFrame:
    """The sample table; each sampled document is written under ``infra_dir=…/work_dir=…/``
    of ``out_dir`` (a fresh folder under the shared checkpoint folder by default)."""
    contracts = current_contracts(read_table(spark, tables_dir, "detail_docs"))
    samples = sampling.work_type_samples(contracts, per_type)
    target = out_dir or work_dir(spark, "work_type_samples")
    sampling.sample_documents(samples, contracts).write.mode("errorifexists").partitionBy(
        "infra_dir", "work_dir").json(target)
    return samples
