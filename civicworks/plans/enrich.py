"""Enrichment jobs: parse and match places against the gazetteer, note quality issues, export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks import schemas
from civicworks.operators import enrich as E
from civicworks.operators import groupings, places, reshape
from civicworks.operators import matching as M
from civicworks.operators import profile as P
from civicworks.operators.gazetteer import resolve_hierarchy, resolved_places
from civicworks.session import work_dir
from civicworks.sources import sinks
from civicworks.sources.documents import current_contracts
from civicworks.sources.tables import read_table


def _contracts(spark, tables_dir, fields=schemas.CONTRACT_DDL):
    return current_contracts(read_table(spark, tables_dir, "detail_docs"), fields)


def _gazetteer(spark, tables_dir):
    return read_table(spark, tables_dir, "gazetteer")


def enriched_contracts(spark: SparkSession, tables_dir: str, keep_match_columns: bool = False,
                       fields: str = schemas.PLACED_DDL) -> DataFrame:
    """Enriched current contracts, checkpointed: reports read them in several branches.

    Reports need few of a contract's ``fields``; exports ask for all of them.
    """
    return E.enrich_contracts(_contracts(spark, tables_dir, fields), _gazetteer(spark, tables_dir),
                              keep_match_columns=keep_match_columns).checkpoint()


def gazetteer_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gazetteer place with its four level names."""
    return resolve_hierarchy(_gazetteer(spark, tables_dir)).select(
        "psgc_code", "barangay_name", "municipality_name", "province_name", "region_name", "location_type")


def location_inputs_and_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place inputs and the search query of every current contract."""
    inputs = E.location_inputs(_contracts(spark, tables_dir, schemas.PLACED_DDL))
    return inputs.select("contractId", "barangay", "municipality", "province", "region", "ext_barangay",
                         "ext_municipality", "ext_province", "search_query")


def fuzzy_place_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity join of the distinct parsed place queries to gazetteer places."""
    inputs = E.location_inputs(_contracts(spark, tables_dir, schemas.PLACED_DDL)).where(F.col("search_query") != "")
    queries = inputs.select(F.col("q_barangay").alias("barangay"), F.col("q_municipality").alias("municipality"),
                            F.col("q_province").alias("province")).distinct()
    keyed = queries.withColumn("qid", F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0002"))
                                                             for c in ["barangay", "municipality", "province"]]))
    # The distinct queries are read twice (matched, then joined back): materialise them once.
    keyed = keyed.checkpoint()
    places_ = resolved_places(_gazetteer(spark, tables_dir))
    return keyed.join(M.fuzzy_match(keyed, places_), "qid").drop("qid")


def direct_place_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substring join of barangay-else-municipality names to gazetteer names."""
    inputs = E.location_inputs(_contracts(spark, tables_dir, schemas.PLACED_DDL))
    names = inputs.select(F.upper(F.col("direct_name")).alias("search_name")).where(
        "search_name IS NOT NULL").distinct().checkpoint()
    matched = M.direct_match(names.withColumn("qid", F.col("search_name")), _gazetteer(spark, tables_dir))
    return names.join(matched.withColumnRenamed("qid", "search_name"), "search_name", "left").select(
        "search_name", "psgc_id", F.coalesce(F.col("n_matches"), F.lit(0)).alias("n_matches"))


def place_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched codes joined to resolved places; null and unknown codes flagged."""
    m = enriched_contracts(spark, tables_dir, keep_match_columns=True)
    return m.select("contractId", "psgc_id", "lookup", *[F.col(f"psgc.{f}").alias(f) for f in E.PSGC_FIELDS])


def location_match_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract: search query, method of the match, matched code and the search notes."""
    m = enriched_contracts(spark, tables_dir, keep_match_columns=True)
    search_codes = ["EXTRACTED_", "INSUFFICIENT_SEARCH_DATA", "LOW_CONFIDENCE_MATCH", "MULTIPLE_MATCHES", "MATCH_FOUND",
                    "PSGC_NOT_FOUND", "NO_PSGC_ID", "MULTIPLE_DIRECT_MATCHES", "DIRECT_MATCH_FOUND",
                    "DIRECT_LOOKUP_FAILED", "ALL_SEARCH_STRATEGIES_FAILED"]
    def is_search(n):
        return F.exists(F.array(*[F.lit(c) for c in search_codes]), lambda c: n.startswith(c))

    return m.select("contractId", "search_query", "match_method", "psgc_id", "score", "n_matches",
                    F.filter(F.coalesce("misc_notes", F.array().cast("array<string>")), is_search).alias("search_notes"))


def enrich_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current contract with cleaned description, place struct and quality notes."""
    return enriched_contracts(spark, tables_dir).select(
        "contractId", "description", "project_description_clean", "psgc", "misc_notes")


def enrich_if_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place structs kept where present, matched with the narrower search elsewhere."""
    out = E.enrich_if_missing(_contracts(spark, tables_dir), _gazetteer(spark, tables_dir))
    return out.select("contractId", "psgc", "psgc_source")


def quality_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per quality note of every contract, in order."""
    return places.notes(enriched_contracts(spark, tables_dir)).select("contractId", "pos", "code", "note")


def note_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every note code that occurs."""
    return places.note_severities(enriched_contracts(spark, tables_dir))


def backfill_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and province filled from the matched place where the contract lacks them."""
    return E.backfill_location(enriched_contracts(spark, tables_dir))


def place_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched share and place-level shares."""
    return places.place_coverage(enriched_contracts(spark, tables_dir))


def place_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributions by matched place name at each level."""
    return places.place_distributions(enriched_contracts(spark, tables_dir))


def place_region_crosstabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched region against infra type and year."""
    return places.place_region_crosstabs(enriched_contracts(spark, tables_dir))


def issue_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of note codes with severity."""
    return places.issue_code_counts(enriched_contracts(spark, tables_dir))


def issue_filter(spark: SparkSession, tables_dir: str, codes: list[str] | None = None) -> DataFrame:
    """High-impact notes (or the given codes) per contract."""
    return places.issue_filter(enriched_contracts(spark, tables_dir), codes)


def enrichment_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency checks of the enrichment."""
    return places.validate_enrichment(enriched_contracts(spark, tables_dir))


def profile_all_groupings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profile counts of contracts and components, enriched where possible."""
    c = _contracts(spark, tables_dir, schemas.PLACED_DDL)
    enriched = E.enrich_if_missing(c, _gazetteer(spark, tables_dir))
    return groupings.profile_all(E.with_filled_location(enriched), P.explode_components(c))


def profile_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole-corpus profile as one long table ``(section, name, key1, key2, n, pct, label)``.

    The enriched corpus is written once to the work folder and every section reads it. A region or province that a
    contract lacks is taken from its matched place. Section ``distinct`` counts the names of each dimension and place level.
    """
    target = out_dir or work_dir(spark, "profile")
    c = _contracts(spark, tables_dir)
    enriched = E.enrich_if_missing(c, _gazetteer(spark, tables_dir))
    sinks.write_table(enriched, os.path.join(target, "enriched"))
    e = E.with_filled_location(spark.read.parquet(os.path.join(target, "enriched")))
    comps = P.explode_components(e)
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def rows(section, df, name, key1, key2, n, pct, label):
        return df.select(F.lit(section).alias("section"), name.alias("name"), key1.alias("key1"), key2.alias("key2"),
                         n.cast("bigint").alias("n"), pct.cast("double").alias("pct"), label.alias("label"))

    cov = P.coverage_summary(e)
    grades = P.completeness_grades(e)
    shape = P.distribution_shape(e, comps)
    alerts = P.quality_alerts(e, comps)
    trend = P.year_trend(e)
    counts = groupings.profile_all(e, comps)
    names = P.contract_cardinalities(e, comps).unionByName(places.place_cardinalities(e))
    parts = [
        rows("distinct", names, F.col("dimension"), none_s, none_s, F.col("n_distinct"), none_d, none_s),
        rows("coverage", cov, F.col("metric"), none_s, none_s, F.col("n"), F.col("pct"), none_s),
        rows("grade", grades, F.col("field"), none_s, none_s, F.lit(None), F.col("pct_present"), F.col("grade")),
        rows("shape", shape, F.col("dimension"), none_s, none_s, F.lit(None), F.col("measure"), F.col("label")),
        rows("alert", alerts, F.col("rule"), none_s, none_s, F.col("observed"), none_d,
             F.when(F.col("fired"), "fired").otherwise("ok")),
        rows("trend", trend, F.lit("peak_year"), F.col("peak_year"), none_s, F.col("peak_n"), F.col("peak_pct"),
             F.col("trend")),
        rows("counts", counts, F.col("grouping"), F.col("key1"), F.col("key2"), F.col("n"), none_d, none_s),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _export(spark, tables_dir, out_dir, layout, name):
    target = out_dir or work_dir(spark, name)
    sinks.write_table(layout(enriched_contracts(spark, tables_dir, fields=schemas.CONTRACT_DDL)), target)
    return spark.read.parquet(target)


def flat_contract_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every enriched contract as a flat 54-column row."""
    return _export(spark, tables_dir, out_dir, reshape.flatten_contract, "flat")


def nested_contract_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every enriched contract as a 24-column nested row."""
    return _export(spark, tables_dir, out_dir, reshape.nest_contract, "nested")


def enriched_json_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write enriched documents inside their envelopes as JSON Lines."""
    target = out_dir or work_dir(spark, "enriched_json")
    reshape.enriched_documents(enriched_contracts(spark, tables_dir, fields=schemas.CONTRACT_DDL)).select("value").write.text(target)
    return spark.read.text(target)


def enrich_and_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole enrichment job: enrich once, then write the flat, nested and JSON exports.

    Returns one row per export with its folder and row count.
    """
    target = out_dir or work_dir(spark, "enrich_and_export")
    sinks.write_table(enriched_contracts(spark, tables_dir, fields=schemas.CONTRACT_DDL), os.path.join(target, "enriched"))
    e = spark.read.parquet(os.path.join(target, "enriched"))
    sinks.write_table(reshape.flatten_contract(e), os.path.join(target, "flat"))
    sinks.write_table(reshape.nest_contract(e), os.path.join(target, "nested"))
    reshape.enriched_documents(e).select("value").write.text(os.path.join(target, "json"))
    counts = [spark.read.parquet(os.path.join(target, "flat")).select(F.lit("flat").alias("export"), F.count("*").alias("n")),
              spark.read.parquet(os.path.join(target, "nested")).select(F.lit("nested").alias("export"), F.count("*").alias("n")),
              spark.read.text(os.path.join(target, "json")).select(F.lit("json").alias("export"), F.count("*").alias("n"))]
    out = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return out.select("export", F.lit(target).alias("path"), F.col("n").cast("bigint").alias("rows"))


def place_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the gazetteer the matched contracts reach, per level."""
    matched = enriched_contracts(spark, tables_dir).select("psgc.*")
    return places.place_reach(matched, resolve_hierarchy(_gazetteer(spark, tables_dir)))


def place_match_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the matched place of a contract is the one that surveyors found, per match method and score band."""
    matched = enriched_contracts(spark, tables_dir, keep_match_columns=True)
    return places.match_accuracy(matched, read_table(spark, tables_dir, "site_surveys"))
