"""Corpus profile: coverage, distributions, crosstabs, rankings, grades and trends.

Grain is the contract unless a function says *component*: components are the
elements of ``components`` whose ``typeOfWork`` is present, each carrying its
contract's fields, and a work type repeated inside a contract counts once per
element. Missing keys are left out of a distribution and of its denominator.
Ties rank by count descending, then key ascending in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicworks.functions.predicates import present, year_order
from civicworks.functions.text import preview, safe_name
from civicworks.operators import shares

# The seven infra types of the wide year table, in column order.
PIVOT_INFRA_TYPES = [
    ("roads", "Roads"),
    ("buildings_and_facilities", "Buildings and Facilities"),
    ("flood_control_and_drainage", "Flood Control and Drainage"),
    ("bridges", "Bridges"),
    ("water_provision_and_storage", "Water Provision and Storage"),
    ("buildings", "Buildings"),
    ("septage_and_sewerage_plants", "Septage and Sewerage Plants"),
]


def profile_columns(contracts: DataFrame) -> DataFrame:
    """The contract fields a profile reads, with ``region``/``province`` lifted out of ``location``."""
    return contracts.select(
        "doc_id", "contractId", "description", "infraType", "infraYear",
        F.col("location.region").alias("region"), F.col("location.province").alias("province"),
        "components",
    )


def explode_components(contracts: DataFrame) -> DataFrame:
    """One row per component with a present ``typeOfWork``, carrying its contract's fields."""
    base = profile_columns(contracts)
    exploded = base.select(
        "doc_id", "contractId", "infraType", "infraYear", "region", "province", "description",
        F.posexplode("components").alias("pos", "c"),
    )
    return exploded.where(present(F.col("c.typeOfWork"))).select(
        "doc_id", "contractId", F.col("pos").cast("int").alias("pos"),
        F.col("c.componentId").alias("componentId"), F.col("c.typeOfWork").alias("typeOfWork"),
        F.col("c.infraType").alias("component_infraType"), F.col("c.province").alias("component_province"),
        "infraType", "infraYear", "region", "province", "description",
    )


def distribution(rows: DataFrame, key: str) -> DataFrame:
    """``(key, n, pct)`` over rows whose key is present; pct of the present total."""
    counts = shares.count_by(rows.where(present(F.col(key))), [key])
    return shares.with_total_share(counts)


def crosstab(rows: DataFrame, group: str, key: str) -> DataFrame:
    """``(group, key, n, pct)`` over rows with both present; pct of the group's total."""
    kept = rows.where(present(F.col(group)) & present(F.col(key)))
    return shares.with_group_share(shares.count_by(kept, [group, key]), [group])


def top_per_group(rows: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """``crosstab`` cut to the k largest keys per group, with ``rank`` and ``n_keys``."""
    return shares.top_k_per_group(crosstab(rows, group, key), [group], key, k)


def by_province(contracts: DataFrame, k: int = 50) -> DataFrame:
    dist = distribution(profile_columns(contracts), "province")
    return shares.top_k(dist, [F.col("n").desc(), F.col("province").asc()], k).select(
        "province", "n", "pct", "rank"
    )


def by_year(contracts: DataFrame) -> DataFrame:
    dist = distribution(profile_columns(contracts), "infraYear")
    return dist.withColumn("year_order", year_order(F.col("infraYear"))).orderBy("year_order", "infraYear")


def infra_by_work(components: DataFrame) -> DataFrame:
    kept = components.where(present(F.col("infraType")))
    return shares.count_by(kept, ["infraType", "typeOfWork"])


def top_pairs(components: DataFrame, k: int = 20) -> DataFrame:
    pairs = infra_by_work(components)
    return shares.top_k(pairs, [F.col("n").desc(), F.col("infraType").asc(), F.col("typeOfWork").asc()], k)


def year_infra_pivot(components: DataFrame) -> DataFrame:
    """Year by the seven fixed infra types, component counts, zero-filled."""
    kept = components.where(present(F.col("infraYear")))
    return kept.groupBy("infraYear").agg(
        *[F.count_if(F.col("infraType") == F.lit(v)).cast("bigint").alias(name) for name, v in PIVOT_INFRA_TYPES]
    )


def leaders_by_group(counts: DataFrame, group: str, key: str) -> DataFrame:
    """The leading key of each group (n desc, key asc)."""
    return shares.first_per_group(counts, [group], [F.col("n").desc(), F.col(key).asc()])


def top_infra_by_year(components: DataFrame, years: int = 10) -> DataFrame:
    counts = crosstab(components, "infraYear", "infraType")
    leaders = leaders_by_group(counts, "infraYear", "infraType")
    order = [year_order(F.col("infraYear")).desc(), F.col("infraYear").desc()]
    return leaders.orderBy(*order).limit(years).select("infraYear", "infraType", "n")


def work_to_infra(components: DataFrame) -> DataFrame:
    """Per work type, the sorted distinct present infra types of contracts having it."""
    pairs = components.select(
        "typeOfWork", F.when(present(F.col("infraType")), F.col("infraType")).alias("infraType")
    ).distinct()
    return pairs.groupBy("typeOfWork").agg(F.array_sort(F.collect_set("infraType")).alias("infraTypes"))


def coverage_counts(contracts: DataFrame) -> DataFrame:
    """One row of contract counts behind the coverage metrics."""
    base = profile_columns(contracts)
    has_work = F.exists("components", lambda c: present(c["typeOfWork"]))
    return base.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(present(F.col("infraType"))).alias("with_infra_type"),
        F.count_if(has_work).alias("with_work_type"),
        F.count_if(present(F.col("components"), "array")).alias("with_components"),
        F.count_if(~present(F.col("infraType"))).alias("missing_infra_type"),
        F.count_if(~F.coalesce(has_work, F.lit(False))).alias("missing_work_type"),
        F.count_if(~present(F.col("region"))).alias("missing_region"),
        F.count_if(~present(F.col("province"))).alias("missing_province"),
        F.count_if(~present(F.col("infraYear"))).alias("missing_year"),
    )


COVERAGE_METRICS = [
    "total", "with_infra_type", "with_work_type", "with_components", "missing_infra_type",
    "missing_work_type", "missing_region", "missing_province", "missing_year",
]


def coverage_summary(contracts: DataFrame) -> DataFrame:
    counts = coverage_counts(contracts)
    long = counts.unpivot(["total"], COVERAGE_METRICS, "metric", "n")
    return long.select("metric", F.col("n").cast("bigint").alias("n"), shares.share(F.col("n"), F.col("total")).alias("pct"))


GRADED_FIELDS = [("infra_type", "missing_infra_type", "Limited"), ("work_type", "missing_work_type", "Limited"),
                 ("region", "missing_region", "Needs improvement"), ("year", "missing_year", "Needs improvement")]


def completeness_grades(contracts: DataFrame) -> DataFrame:
    counts = coverage_counts(contracts)
    rows = F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(col).alias("missing"), F.lit(low).alias("low"))
        for field, col, low in GRADED_FIELDS
    ])
    long = counts.select("total", F.inline(rows))
    missing_pct = shares.share(F.col("missing"), F.col("total"))
    return long.select(
        "field", missing_pct.alias("missing_pct"), (F.lit(100.0) - missing_pct).alias("pct_present"),
        F.when(missing_pct < 5, "Excellent").when(missing_pct < 20, "Good").otherwise(F.col("low")).alias("grade"),
    )


def _concentration(dist: DataFrame) -> DataFrame:
    return dist.agg(shares.share(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).alias("measure"))


def distribution_shape(contracts: DataFrame, components: DataFrame) -> DataFrame:
    base = profile_columns(contracts)
    infra = _concentration(shares.count_by(base.where(present(F.col("infraType"))), ["infraType"]))
    region = _concentration(shares.count_by(base.where(present(F.col("region"))), ["region"]))
    work = components.agg(F.count_distinct("typeOfWork").cast("double").alias("measure"))
    m = F.col("measure")
    return (
        infra.select(F.lit("infra_type").alias("dimension"), m,
                     F.when(m > 50, "High").when(m > 30, "Moderate").otherwise("Well distributed").alias("label"))
        .unionByName(region.select(F.lit("region").alias("dimension"), m,
                     F.when(m > 30, "High").when(m > 15, "Moderate").otherwise("Well distributed").alias("label")))
        .unionByName(work.select(F.lit("work_type").alias("dimension"), m,
                     F.when(m > 50, "High").when(m > 20, "Moderate").otherwise("Low").alias("label")))
    )


def quality_alerts(contracts: DataFrame, components: DataFrame) -> DataFrame:
    counts = coverage_counts(contracts)
    n_work = components.select(F.count_distinct("typeOfWork")).scalar()
    def rule(name, observed, fired):
        return F.struct(F.lit(name).alias("rule"), observed.cast("bigint").alias("observed"), fired.alias("fired"))

    rules = F.array(
        rule("missing_infra_type", F.col("missing_infra_type"), F.col("missing_infra_type") > 0),
        rule("missing_work_type", F.col("missing_work_type"), F.col("missing_work_type") > 0),
        rule("many_work_types", n_work, n_work > 100),
        rule("missing_region", F.col("missing_region"), F.col("missing_region") > F.col("total") * 0.1),
        rule("missing_year", F.col("missing_year"), F.col("missing_year") > F.col("total") * 0.1),
    )
    return counts.select(F.inline(rules)).select("rule", F.col("observed").cast("bigint"), "fired")


def contract_cardinalities(contracts: DataFrame, components: DataFrame) -> DataFrame:
    base = profile_columns(contracts)

    def distinct_present(c: str):
        return F.count_distinct(F.when(present(F.col(c)), F.col(c)))

    per_contract = base.agg(
        distinct_present("infraType").alias("infra_type"), distinct_present("region").alias("region"),
        distinct_present("province").alias("province"), distinct_present("infraYear").alias("year"),
    )
    paired = F.when(present(F.col("infraType")), F.col("infraType"))
    per_component = components.agg(
        F.count_distinct("typeOfWork").alias("work_type"),
        F.count_distinct(paired, F.col("typeOfWork")).alias("infra_work_pair"),
        F.count_distinct(paired).alias("infra_with_work"),
    )
    a = per_contract.unpivot([], ["infra_type", "region", "province", "year"], "dimension", "n_distinct")
    b = per_component.unpivot([], ["work_type", "infra_work_pair", "infra_with_work"], "dimension", "n_distinct")
    return a.unionByName(b).select("dimension", F.col("n_distinct").cast("bigint"))


# Boards of the leader board: (board, distribution, k).
BOARDS = [("infra_10", "infra", 10), ("infra_3", "infra", 3), ("work_15", "work", 15), ("work_5", "work", 5),
          ("region_5", "region", 5), ("province_5", "province", 5)]


def leader_board(contracts: DataFrame, components: DataFrame) -> DataFrame:
    base = profile_columns(contracts)
    sources = [("infra", base, "infraType"), ("work", components, "typeOfWork"),
               ("region", base, "region"), ("province", base, "province")]
    dists = None
    for name, rows, key in sources:
        counts = shares.count_by(rows.where(present(F.col(key))), [key]).select(
            F.lit(name).alias("dist"), F.col(key).alias("value"), "n")
        dists = counts if dists is None else dists.unionByName(counts)
    ranked = shares.top_k_per_group(shares.with_group_share(dists, ["dist"]), ["dist"], "value", 15)
    boards = F.array(*[F.struct(F.lit(b).alias("board"), F.lit(d).alias("d"), F.lit(k).alias("k")) for b, d, k in BOARDS])
    exploded = ranked.select("*", F.explode(boards).alias("b"))
    return exploded.where((F.col("b.d") == F.col("dist")) & (F.col("rank") <= F.col("b.k"))).select(
        F.col("b.board").alias("board"), F.col("rank").cast("int").alias("rank"), "value", "n", "pct"
    )


def year_trend(contracts: DataFrame) -> DataFrame:
    """Year range, peak year and the direction over the last six digit years."""
    counts = shares.count_by(profile_columns(contracts).where(present(F.col("infraYear"))), ["infraYear"])
    counts = counts.withColumn("digit_year", F.when(F.col("infraYear").rlike("^[0-9]+$"), year_order(F.col("infraYear"))))
    max_year = counts.select(F.max("digit_year")).scalar()
    peak_n = counts.select(F.max("n")).scalar()
    recent = F.col("digit_year") >= (max_year - 5)
    first_n = F.min_by(F.when(recent, F.col("n")), F.when(recent, F.struct("digit_year", "infraYear")))
    last_n = F.max_by(F.when(recent, F.col("n")), F.when(recent, F.struct("digit_year", "infraYear")))
    n_recent = F.count_if(recent)
    stats = counts.agg(
        F.min("digit_year").alias("min_year"), F.max("digit_year").alias("max_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.min(F.when(F.col("n") == peak_n, F.col("infraYear"))).alias("peak_year"),
        F.max("n").alias("peak_n"), F.sum("n").alias("all_n"),
        n_recent.alias("n_recent"), first_n.alias("first_n"), last_n.alias("last_n"),
    )
    has_two = F.col("n_recent") >= 2
    return stats.select(
        F.col("min_year").cast("bigint"), F.col("max_year").cast("bigint"),
        (F.col("max_year") - F.col("min_year") + 1).cast("bigint").alias("span"),
        F.col("n_years").cast("bigint"), "peak_year", F.col("peak_n").cast("bigint"),
        shares.share(F.col("peak_n"), F.coalesce(F.col("all_n"), F.lit(0))).alias("peak_pct"),
        F.when(has_two, F.when(F.col("last_n") > F.col("first_n"), "increasing").otherwise("decreasing")).alias("trend"),
        F.when(has_two, F.col("first_n")).cast("bigint").alias("first_n"),
        F.when(has_two, F.col("last_n")).cast("bigint").alias("last_n"),
    )


def group_examples(contracts: DataFrame, components: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` contracts per region, year, infra type and work type value."""
    base = profile_columns(contracts)
    none = F.lit(None).cast("string")
    parts = [
        base.where(present(F.col(c))).select(F.lit(d).alias("dimension"), F.col(c).alias("value"), "contractId",
                                              F.lit(-1).alias("pos"), none.alias("componentId"), "description", "doc_id")
        for d, c in [("region", "region"), ("year", "infraYear"), ("infra_type", "infraType")]
    ]
    parts.append(components.select(F.lit("work_type").alias("dimension"), F.col("typeOfWork").alias("value"),
                                   "contractId", "pos", "componentId", "description", "doc_id"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    w = Window.partitionBy("dimension", "value").orderBy("contractId", "pos", "doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("dimension", "value", "rank", "contractId", "componentId",
                         preview(F.col("description"), 100).alias("preview"))


def safe_names(contracts: DataFrame, components: DataFrame) -> DataFrame:
    infra = profile_columns(contracts).where(present(F.col("infraType"))).select(
        F.lit("infra").alias("kind"), F.col("infraType").alias("value")).distinct()
    work = components.select(F.lit("work").alias("kind"), F.col("typeOfWork").alias("value")).distinct()
    both = infra.unionByName(work)
    name = F.when(F.col("kind") == "work", safe_name(F.col("value"), 100)).otherwise(safe_name(F.col("value")))
    return both.select("kind", "value", name.alias("safe_name"))


def first_component_and_winner(contracts: DataFrame) -> DataFrame:
    first = F.get(F.col("components"), 0)
    winner = F.get(F.filter("bidders", lambda b: F.coalesce(b["isWinner"], F.lit(False))), 0)
    return contracts.select(
        "contractId",
        first["componentId"].alias("component_id"), first["description"].alias("component_description"),
        first["typeOfWork"].alias("component_typeOfWork"), first["region"].alias("component_region"),
        first["province"].alias("component_province"),
        F.coalesce(F.size("components"), F.lit(0)).cast("bigint").alias("components_count"),
        F.coalesce(F.size("bidders"), F.lit(0)).cast("bigint").alias("bidders_count"),
        F.coalesce(F.size("coordinates"), F.lit(0)).cast("bigint").alias("coordinates_count"),
        winner["name"].alias("winner_name"), winner["pcabId"].alias("winner_pcabId"),
    )
