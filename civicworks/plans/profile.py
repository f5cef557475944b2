"""Profile jobs over the current contracts of ``detail_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks import schemas
from civicworks.operators import profile as P
from civicworks.operators import shares
from civicworks.sources.documents import current_contracts
from civicworks.sources.tables import read_table


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_contracts(read_table(spark, tables_dir, "detail_docs"))


def profile_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts with only the fields that profiles read."""
    return current_contracts(read_table(spark, tables_dir, "detail_docs"), schemas.PROFILE_DDL)


def profiled_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts with the fields that profiles read, checkpointed once.

    For reports that read the contracts in several branches (or run small scalar
    jobs first): the documents are parsed once instead of once per branch.
    """
    return profile_contracts(spark, tables_dir).drop("landed_at", "path", "env_status", "env_code").checkpoint()


def components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.explode_components(profile_contracts(spark, tables_dir))


def _base(spark, tables_dir):
    return P.profile_columns(profile_contracts(spark, tables_dir))


def by_infra_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts per top-level infra type, with shares."""
    return P.distribution(_base(spark, tables_dir), "infraType")


def by_work_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components per work type, with shares."""
    return P.distribution(components(spark, tables_dir), "typeOfWork")


def by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts per raw region text, with shares."""
    return P.distribution(_base(spark, tables_dir), "region")


def by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most common raw provinces."""
    return P.by_province(profile_contracts(spark, tables_dir))


def by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts per year in numeric year order."""
    return P.by_year(profile_contracts(spark, tables_dir))


def infra_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract infra type against component work type, per component."""
    return P.infra_by_work(components(spark, tables_dir))


def region_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty provinces within each raw region."""
    return P.top_per_group(_base(spark, tables_dir), "region", "province", 20).select(
        "region", "province", "n", "pct", "rank", "n_keys")


def region_by_infra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infra-type mix of each raw region."""
    return P.crosstab(_base(spark, tables_dir), "region", "infraType")


def region_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year mix of each raw region."""
    return P.crosstab(_base(spark, tables_dir), "region", "infraYear")


def year_by_infra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infra-type mix of each year at component grain."""
    return P.crosstab(components(spark, tables_dir), "infraYear", "infraType")


def year_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top fifteen work types per year at component grain."""
    return P.top_per_group(components(spark, tables_dir), "infraYear", "typeOfWork", 15).select(
        "infraYear", "typeOfWork", "n", "pct", "rank", "n_keys")


def year_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw region mix of each year."""
    return P.crosstab(_base(spark, tables_dir), "infraYear", "region")


def year_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten raw provinces per year."""
    return P.top_per_group(_base(spark, tables_dir), "infraYear", "province", 10).select(
        "infraYear", "province", "n", "pct", "rank", "n_keys")


def year_infra_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year by the seven fixed infra types, component counts."""
    return P.year_infra_pivot(components(spark, tables_dir))


def top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most common (infra type, work type) pairs."""
    return P.top_pairs(components(spark, tables_dir)).select("infraType", "typeOfWork", "n", F.col("rank").cast("int"))


def work_to_infra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work type, the sorted infra types seen with it."""
    return P.work_to_infra(components(spark, tables_dir))


def contract_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct counts of the main profile dimensions."""
    c = profiled_contracts(spark, tables_dir)
    return P.contract_cardinalities(c, P.explode_components(c))


def leader_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked leaders of the main distributions."""
    c = profiled_contracts(spark, tables_dir)
    return P.leader_board(c, P.explode_components(c))


def top_infra_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading infra type in each of the ten latest years."""
    return P.top_infra_by_year(components(spark, tables_dir))


def top_infra_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading infra type of each raw region with its share."""
    counts = P.crosstab(_base(spark, tables_dir), "region", "infraType")
    return P.leaders_by_group(counts, "region", "infraType").select("region", "infraType", "n", "pct")


def peak_year_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest year of each raw region with its share."""
    counts = P.crosstab(_base(spark, tables_dir), "region", "infraYear")
    return P.leaders_by_group(counts, "region", "infraYear").select("region", "infraYear", "n", "pct")


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of the key fields over all current contracts."""
    return P.coverage_summary(profile_contracts(spark, tables_dir))


def completeness_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness grades of infra type, work type, region and year."""
    return P.completeness_grades(profile_contracts(spark, tables_dir))


def distribution_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration of infra types and regions, granularity of work types."""
    c = profiled_contracts(spark, tables_dir)
    return P.distribution_shape(c, P.explode_components(c))


def year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year range, peak and recent direction."""
    return P.year_trend(profiled_contracts(spark, tables_dir))


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five data quality rules with observations."""
    c = profiled_contracts(spark, tables_dir)
    return P.quality_alerts(c, P.explode_components(c))


def group_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three example contracts per region, year, infra type and work type."""
    c = profiled_contracts(spark, tables_dir)
    return P.group_examples(c, P.explode_components(c))


def safe_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-system safe names of infra and work types."""
    c = profiled_contracts(spark, tables_dir)
    return P.safe_names(c, P.explode_components(c))


def explode_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per component with a present work type."""
    return components(spark, tables_dir).select(
        "contractId", "pos", "componentId", "typeOfWork", "component_infraType", "component_province",
        "infraType", "infraYear", "region")


def first_component_and_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First component, collection sizes and first winner per contract."""
    return P.first_component_and_winner(contracts(spark, tables_dir))


