"""Reports over enriched contracts: place coverage, distributions, crosstabs, notes and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicworks.functions.predicates import present
from civicworks.operators import shares
from civicworks.operators.enrich import HIGH_IMPACT, PSGC_FIELDS, note_code, note_severity

# Place distributions: (level, psgc field, k or None for all).
PLACE_LEVELS = [("barangay", "barangay_name", 50), ("municipality", "municipality_name", 50),
                ("province", "province_name", 30), ("region", "region_name", None),
                ("match_level", "location_type", None)]


def is_enriched(col: str = "psgc"):
    return F.exists(F.array(*[F.col(f"{col}.{f}") for f in PSGC_FIELDS]), lambda x: present(x))


def place_coverage(enriched: DataFrame) -> DataFrame:
    """Enriched share of all contracts; barangay, municipality and code shares of the enriched."""
    e = is_enriched()
    c = enriched.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(e).alias("enriched"),
        F.count_if(e & present(F.col("psgc.barangay_name"))).alias("with_barangay"),
        F.count_if(e & present(F.col("psgc.municipality_name"))).alias("with_municipality"),
        F.count_if(e & present(F.col("psgc.psgc_code"))).alias("with_psgc_code"),
    )
    rows = F.array(
        F.struct(F.lit("enriched").alias("metric"), F.col("enriched").alias("n"), F.col("total").alias("base")),
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("n"), F.col("enriched").alias("base"))
          for m in ["with_barangay", "with_municipality", "with_psgc_code"]],
    )
    return c.select(F.inline(rows)).select("metric", F.col("n").cast("bigint"), shares.share(F.col("n"), F.col("base")).alias("pct"))


def place_distributions(enriched: DataFrame) -> DataFrame:
    """Contracts per matched place name at each level (namesakes merge), top-k where the level has one."""
    rows = None
    for level, field, _ in PLACE_LEVELS:
        part = enriched.select(F.lit(level).alias("level"), F.col(f"psgc.{field}").alias("name")).where(present(F.col("name")))
        rows = part if rows is None else rows.unionByName(part)
    counts = shares.with_group_share(shares.count_by(rows, ["level", "name"]), ["level"])
    ranked = shares.top_k_per_group(counts, ["level"], "name", 1 << 30)
    limits = F.create_map(*[F.lit(x) for level, _, k in PLACE_LEVELS for x in (level, k or (1 << 30))])
    return ranked.where(F.col("rank") <= F.element_at(limits, F.col("level"))).select(
        "level", "name", "n", "pct", F.col("rank").cast("int"))


def place_region_crosstabs(enriched: DataFrame) -> DataFrame:
    """Matched region against the contract's own infra type and year."""
    base = enriched.select(F.col("psgc.region_name").alias("region_name"), "infraType", "infraYear").where(
        present(F.col("region_name")))
    a = base.where(present(F.col("infraType"))).select("region_name", F.lit("infra_type").alias("dimension"),
                                                         F.col("infraType").alias("value"))
    b = base.where(present(F.col("infraYear"))).select("region_name", F.lit("year").alias("dimension"),
                                                         F.col("infraYear").alias("value"))
    return shares.count_by(a.unionByName(b), ["region_name", "dimension", "value"])


def notes(enriched: DataFrame) -> DataFrame:
    """``(contractId, pos, note, code, severity)``: one row per note, in order."""
    exploded = enriched.select("contractId", F.posexplode("misc_notes").alias("pos", "note"))
    return exploded.select("contractId", F.col("pos").cast("int"), "note", note_code(F.col("note")).alias("code"),
                           note_severity(note_code(F.col("note"))).alias("severity"))


def issue_code_counts(enriched: DataFrame) -> DataFrame:
    """Notes per code, the most frequent first."""
    counts = notes(enriched).groupBy("code", "severity").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.orderBy(F.desc("n"), "code")


def issue_filter(enriched: DataFrame, codes: list[str] | None = None) -> DataFrame:
    n = notes(enriched)
    return n.where(F.col("code").isin(*(codes or HIGH_IMPACT))).select("contractId", "pos", "code", "note")


def note_severities(enriched: DataFrame) -> DataFrame:
    return notes(enriched).select("code", "severity").distinct()


def validate_enrichment(enriched: DataFrame) -> DataFrame:
    """Checks over enriched rows: ``(check, n_checked, n_failed)``.

    code_10_digits: a matched code is ten digits; all_levels: a matched barangay has all
    four level names; location_removed: the cleaned text no longer holds the barangay
    part; notes_agree: a match note exactly when a place was matched.
    """
    e = is_enriched()
    code_ok = F.coalesce(F.col("psgc.psgc_code").rlike(r"^[0-9]{10}$"), F.lit(False))
    barangay = F.lower(F.col("psgc.location_type")) == "barangay"
    levels_ok = F.forall(F.array(*[F.col(f"psgc.{lvl}_name") for lvl in ["barangay", "municipality", "province", "region"]]),
                         lambda x: present(x))
    has_text = present(F.col("project_description_clean"))
    removed = ~F.coalesce(F.upper(F.col("project_description_clean")).contains("BARANGAY "), F.lit(False))
    codes = F.transform(F.coalesce(F.col("misc_notes"), F.array().cast("array<string>")), lambda x: note_code(x))
    match_note = F.array_contains(codes, "MATCH_FOUND") | F.array_contains(codes, "DIRECT_MATCH_FOUND")
    miss_note = F.array_contains(codes, "LOCATION_NOT_FOUND")
    agree = F.when(e, match_note & ~miss_note).otherwise(miss_note & ~match_note)
    agg = enriched.agg(
        F.count_if(e).alias("c1"), F.count_if(e & ~code_ok).alias("f1"),
        F.count_if(e & barangay).alias("c2"), F.count_if(e & barangay & ~levels_ok).alias("f2"),
        F.count_if(has_text).alias("c3"), F.count_if(has_text & ~removed).alias("f3"),
        F.count(F.lit(1)).alias("c4"), F.count_if(~agree).alias("f4"),
    )
    rows = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"c{i}").cast("bigint").alias("n_checked"),
                              F.col(f"f{i}").cast("bigint").alias("n_failed"))
                     for i, name in enumerate(["code_10_digits", "all_levels", "location_removed", "notes_agree"], 1)])
    return agg.select(F.inline(rows))


def place_reach(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """How many distinct place names of each level the contracts reach, out of all in the gazetteer.

    Both tables have ``barangay_name`` to ``region_name``. All four levels get a row; null and ``''`` are no names.
    """
    levels = ["barangay", "municipality", "province", "region"]

    def names(df: DataFrame) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(x).alias("level"), F.col(f"{x}_name").alias("name")) for x in levels]))
        return df.select(each.alias("n")).select("n.*").where("name <> ''").groupBy("level", "name").count()

    reached = names(places).groupBy("level").agg(F.sum("count").alias("n_contracts"), F.count("*").alias("names_reached"))
    known = names(gazetteer).groupBy("level").agg(F.count("*").alias("names_total"))
    every = places.sparkSession.createDataFrame([(x,) for x in levels], "level string")
    counts = every.join(reached, "level", "left").join(known, "level", "left").na.fill(0)
    pct = 100.0 * F.col("names_reached") / F.greatest("names_total", F.lit(1))
    return counts.select("level", "n_contracts", "names_reached", "names_total", pct.alias("pct_reached"))


def place_cardinalities(enriched: DataFrame) -> DataFrame:
    """``dimension, n_distinct``: how many different names the matched places have at each level."""
    levels = ["barangay", "municipality", "province", "region"]
    counts = enriched.agg(*[F.count_distinct(F.when(present(F.col(f"psgc.{x}_name")), F.col(f"psgc.{x}_name"))).alias(f"place_{x}") for x in levels])
    return counts.unpivot([], [f"place_{x}" for x in levels], "dimension", "n_distinct")


#: Match methods and their score bands, in the order of the report.
MATCH_BANDS = [("similarity", "60-70"), ("similarity", "70-80"), ("similarity", "80-90"), ("similarity", "90-100"),
               ("direct", "none"), ("unmatched", "none"), ("no_terms", "none")]


def match_accuracy(matched: DataFrame, surveys: DataFrame) -> DataFrame:
    """How often the place of a contract is the one that surveyors recorded, per match method and score band.

    ``matched`` has ``contractId``, ``search_query``, ``match_method``, ``score`` and ``psgc``, as ``enrich_contracts`` gives them with its match columns.
    The latest survey of a contract counts, and only if it names a place. Every method and band has its row.
    """
    latest = surveys.groupBy(F.col("contract_id").alias("contractId")).agg(
        F.max_by("psgc_id", F.struct("surveyed_at", "survey_id")).alias("truth")).where("truth <> ''")
    low = F.least(F.floor(F.col("score") / 10) * 10, F.lit(90)).cast("int")
    method = (F.when(F.col("match_method") == "fuzzy", "similarity").when(F.col("match_method") == "direct", "direct")
              .when(F.coalesce(F.col("search_query"), F.lit("")) == "", "no_terms").otherwise("unmatched"))
    judged = matched.join(latest, "contractId").select(
        method.alias("method"), F.when(method == "similarity", F.concat_ws("-", low, low + 10)).otherwise("none").alias("score_band"),
        F.coalesce(F.col("psgc.psgc_code") == F.col("truth"), F.lit(False)).alias("agrees"))
    counts = judged.groupBy("method", "score_band").agg(F.count("*").alias("n"), F.count_if("agrees").alias("n_agree"))
    rows = matched.sparkSession.createDataFrame(MATCH_BANDS, "method string, score_band string")
    rows = rows.join(counts, ["method", "score_band"], "left").fillna(0, ["n", "n_agree"])
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))  # seven rows
    return rows.select("method", "score_band", "n", "n_agree", (100.0 * F.col("n_agree") / F.greatest("n", F.lit(1))).alias("pct_agree"),
                       total.alias("n_surveyed"))
