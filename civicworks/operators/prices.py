"""What works cost: budgets against those of like works, and awards against approved budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicworks.operators.ranks import ranked_values
from civicworks.operators.spending import firms_of


def budget_benchmark(contracts: DataFrame) -> DataFrame:
    """Each contract's budget against the exact median of all contracts whose first component has the same type of work.

    Contracts without a budget above 0 or without such a type are left out. ``pct_below`` is the share of cheaper peers.
    """
    work = F.get("components", F.lit(0))["typeOfWork"]
    priced = contracts.select("doc_id", "contractId", work.alias("typeOfWork"), "budget").where("budget > 0 AND typeOfWork <> ''")
    ranks = ranked_values(priced, ["typeOfWork"], "budget")
    return priced.join(ranks, ["typeOfWork", "budget"]).select(
        "doc_id", "contractId", "typeOfWork", "budget", F.col("total").alias("n_peers"), F.col("median").alias("median_budget"),
        (F.col("budget") / F.col("median")).alias("ratio"), (100.0 * F.col("below") / F.col("total")).alias("pct_below"))


def amount(value: Column) -> Column:
    """A VARIANT number, or the number in a text such as ``1,250.50``; null for anything else."""
    kind = F.schema_of_variant(value)
    text = F.regexp_replace(F.replace(F.try_variant_get(value, "$", "string"), F.lit(",")), r"^\s+|\s+$", "")
    written = F.when(text.rlike(r"\A([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text).try_cast("double")
    return F.when(kind == "STRING", written).when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))


def award_discounts(contracts: DataFrame) -> DataFrame:
    """How far awards fall below the approved budget, per infra type and number of bidding firms.

    ``contracts`` has ``infraType``, ``bidders`` and ``procurement`` with the VARIANT members ``abc`` and ``awardAmount``.
    Only contracts with both amounts above 0 are priced; every other one still counts in ``n_contracts``.
    """
    keys = ["infraType", "n_bidders"]
    rows = contracts.select(
        F.coalesce("infraType", F.lit("")).alias("infraType"), F.coalesce(F.size(firms_of("bidders")), F.lit(0)).cast("long").alias("n_bidders"),
        amount(F.col("procurement.abc")).alias("approved"), amount(F.col("procurement.awardAmount")).alias("awarded"))
    priced = F.coalesce((F.col("approved") > 0) & (F.col("awarded") > 0), F.lit(False))
    rows = rows.select(*keys, *[F.when(priced, F.col(c)).alias(c) for c in ("approved", "awarded")])
    saved = 100.0 * (1 - F.col("awarded") / F.col("approved"))
    sums = rows.groupBy(*keys).agg(
        F.count("*").alias("n_contracts"), F.count("approved").alias("n_priced"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("approved", "awarded")])
    each = ranked_values(rows.select(*keys, saved.alias("saved")).where("saved IS NOT NULL"), keys, "saved")
    medians = each.groupBy(*keys).agg(F.max("median").alias("median_pct_saved"))
    return sums.join(medians, keys, "left").select(
        *keys, "n_contracts", "n_priced", "approved", "awarded", F.when(F.col("n_priced") > 0, saved).alias("pct_saved"), "median_pct_saved")
