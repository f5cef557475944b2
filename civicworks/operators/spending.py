"""Where the money goes: totals by region, year and type, and the firms that bid and win."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicworks.functions.text import normalize_region


def firm_name(name: Column) -> Column:
    """A firm's name in upper case with single spaces; null if nothing is left."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(name, r"\s+", " "))), F.lit(""))


def firms_of(bidders: str) -> Column:
    """The firms among the bidders, each once, in order of their names."""
    names = F.transform(bidders, lambda b: firm_name(b["name"]))
    return F.array_sort(F.array_distinct(F.filter(names, lambda f: f.isNotNull())))


def winning_firm(bidders: str) -> Column:
    """The firm of the first bidder that won."""
    return firm_name(F.get(F.filter(bidders, lambda b: b["isWinner"]), F.lit(0))["name"])


def _money(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0)).alias(col)


def spending_totals(contracts: DataFrame) -> DataFrame:
    """Contracts, budget and payments for every combination of region, year and infra type and every subtotal.

    A missing value reads ``''``; null marks a dimension that is summed over. Contracts are first summed by the three
    dimensions, so only that small table is expanded to the eight levels.
    """
    by_raw = contracts.groupBy(
        F.col("location.region").alias("raw"), F.coalesce("infraYear", F.lit("")).alias("infraYear"),
        F.coalesce("infraType", F.lit("")).alias("infraType"),
    ).agg(F.count("*").alias("contracts"), _money("budget"), _money("amountPaid"))
    named = by_raw.withColumn("region", normalize_region(F.col("raw")))
    return named.cube("region", "infraYear", "infraType").agg(
        F.sum("contracts").alias("contracts"), _money("budget"), _money("amountPaid"))


def region_firm_awards(contracts: DataFrame) -> DataFrame:
    """Contracts and budget won per region and firm, with the firm's share of the region's awarded budget."""
    won = contracts.select(F.col("location.region").alias("raw"), winning_firm("bidders").alias("firm"), "budget").where("firm IS NOT NULL")
    by_raw = won.groupBy("raw", "firm").agg(F.count("*").alias("n"), _money("budget"))
    awards = by_raw.groupBy(normalize_region(F.col("raw")).alias("region"), "firm").agg(
        F.sum("n").alias("n_won"), F.sum("budget").alias("budget_won"))
    regions = awards.groupBy("region").agg(F.sum("budget_won").alias("of_region"))
    share = F.when(F.col("of_region") != 0, 100.0 * F.col("budget_won") / F.col("of_region")).otherwise(F.lit(0.0))
    return awards.join(regions, "region").select("region", "firm", "n_won", "budget_won", share.alias("pct_of_region"))


def cobidding_pairs(contracts: DataFrame) -> DataFrame:
    """Pairs of firms that bid on the same contracts: how often, how often each wins, and how far their bidding overlaps.

    The firms of one contract are paired inside its row and counted before the shuffle.
    """
    named = F.transform("bidders", lambda b: F.struct(firm_name(b["name"]).alias("firm"), b["isWinner"].alias("won")))
    bids = contracts.select(named.alias("bids")).select(
        F.array_sort(F.array_distinct(F.filter("bids.firm", lambda f: f.isNotNull()))).alias("firms"),
        F.filter("bids", lambda b: b["won"])["firm"].alias("winners"))
    firsts = bids.select("firms", "winners", F.posexplode("firms").alias("at", "firm_a"))
    pairs = firsts.select("firm_a", "winners", F.explode(F.slice("firms", F.col("at") + 2, F.size("firms"))).alias("firm_b"))
    together = pairs.groupBy("firm_a", "firm_b").agg(
        F.count("*").alias("n_together"),
        F.count_if(F.array_contains("winners", F.col("firm_a"))).alias("a_won"),
        F.count_if(F.array_contains("winners", F.col("firm_b"))).alias("b_won"))
    totals = bids.select(F.explode("firms").alias("firm")).groupBy("firm").count()
    both = together.join(totals.toDF("firm_a", "n_a"), "firm_a").join(totals.toDF("firm_b", "n_b"), "firm_b")
    overlap = F.col("n_together") / (F.col("n_a") + F.col("n_b") - F.col("n_together"))
    return both.select("firm_a", "firm_b", "n_together", "a_won", "b_won", "n_a", "n_b", overlap.alias("overlap"))


def text_date(text: str) -> Column:
    """The date that a text begins with as ``yyyy-mm-dd``; null if there is none or the calendar lacks it."""
    day = F.left(F.col(text), F.lit(10))
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day).try_cast("date")


def firm_workload(contracts: DataFrame) -> DataFrame:
    """The most contracts that each firm had under way on one day, the first such day and their summed budget.

    Starts and ends become +1 and -1 per firm and day and are added up over the days, so a firm with very many contracts
    leaves one row per day. A contract without both dates, or with an end before its start, counts in ``n_won`` only.
    """
    won = contracts.select(
        winning_firm("bidders").alias("firm"), text_date("startDate").alias("start"), text_date("completionDate").alias("end"), "budget",
    ).where("firm IS NOT NULL")
    ran = won.where("start <= end")
    step = lambda day, change: F.struct(day.alias("day"), F.lit(change).alias("change"))
    steps = ran.select("firm", F.inline(F.array(step(F.col("start"), 1), step(F.date_add("end", 1), -1))))
    days = steps.groupBy("firm", "day").agg(F.sum("change").alias("change"))
    running = days.withColumn("running", F.sum("change").over(Window.partitionBy("firm").orderBy("day")))
    peaks = running.groupBy("firm").agg(F.max("running").alias("peak"), F.max_by("day", F.struct("running", -F.unix_date("day"))).alias("peak_from"))
    on_peak = ran.join(peaks, "firm").where("start <= peak_from AND peak_from <= end")
    budgets = on_peak.groupBy("firm").agg(F.max("peak").alias("peak"), F.max("peak_from").alias("peak_from"), _money("budget"))
    return won.groupBy("firm").agg(F.count("*").alias("n_won")).join(budgets, "firm", "left").select(
        "firm", "n_won", F.coalesce("peak", F.lit(0)).alias("peak"), "peak_from", F.col("budget").alias("peak_budget"))
