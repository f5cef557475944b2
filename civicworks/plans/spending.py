"""Spending and bidding reports over the current contracts of ``detail_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicworks.operators import prices, similar
from civicworks.operators import spending as S
from civicworks.plans.profile import contracts
from civicworks.sources.documents import current_by_id, current_contracts
from civicworks.sources.tables import read_table


def spending_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget and payments by region, year and infra type, with all subtotals."""
    return S.spending_totals(contracts(spark, tables_dir))


def region_firm_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which firms win the public works money of each region."""
    return S.region_firm_awards(contracts(spark, tables_dir))


def cobidding_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firms that bid on the same contracts, to look for bidding that is arranged."""
    return S.cobidding_pairs(contracts(spark, tables_dir))


def similar_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of contracts whose descriptions are nearly the same, to find works recorded or funded twice."""
    current = current_by_id(read_table(spark, tables_dir, "detail_docs"))
    return similar.similar_contracts(current.select("contractId", "description"))


def firm_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most works each firm had under way at once, to spot firms that take on more than they can build."""
    fields = "contractId: STRING, budget: DOUBLE, startDate: STRING, completionDate: STRING, bidders: ARRAY<STRUCT<name: STRING, isWinner: BOOLEAN>>"
    return S.firm_workload(current_contracts(read_table(spark, tables_dir, "detail_docs"), fields).checkpoint())


def budget_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract's budget against those for the same type of work, to find prices far out of line."""
    fields = "contractId: STRING, budget: DOUBLE, components: ARRAY<STRUCT<typeOfWork: STRING>>"
    return prices.budget_benchmark(current_contracts(read_table(spark, tables_dir, "detail_docs"), fields).checkpoint())


def award_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far awards fall below the approved budget by number of bidders, to see what competition saves."""
    fields = ("contractId: STRING, infraType: STRING, bidders: ARRAY<STRUCT<name: STRING>>, "
              "procurement: STRUCT<abc: VARIANT, awardAmount: VARIANT>")
    return prices.award_discounts(current_contracts(read_table(spark, tables_dir, "detail_docs"), fields).checkpoint())
