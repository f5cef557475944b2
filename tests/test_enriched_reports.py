"""Reports and exports over a few made-up enriched contracts, with results worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from civicworks.operators import places
from civicworks.plans import enrich as jobs

PSGC = "barangay_name: STRING, municipality_name: STRING, province_name: STRING, region_name: STRING, psgc_code: STRING, location_type: STRING"
SCHEMA = (f"contractId STRING, infraType STRING, infraYear STRING, location STRUCT<region: STRING, province: STRING>, psgc STRUCT<{PSGC}>, "
          "misc_notes ARRAY<STRING>, project_description_clean STRING")
ROWS = [
    ("A", "Roads", "2020", ("R1", "P1"), ("Brgy", "Muni", "Prov", "Reg", "0102801001", "Barangay"), ["MATCH_FOUND: x"], "Road"),
    ("B", "Roads", "2021", (None, ""), (None, "Muni", "Prov", "Reg", "0102800000", "Municipality"), ["MISSING_REGION: x", "DIRECT_MATCH_FOUND: y"], "Road BARANGAY X"),
    ("C", "Roads", "2021", ("R2", None), (None,) * 6, ["LOCATION_NOT_FOUND: z", "MISSING_BIDDERS: q"], None),
    ("D", "Bridges", "2021", None, ("Brgy", None, "Prov", "Reg", "123", "Barangay"), None, ""),
]


@pytest.fixture(scope="module")
def enriched(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows_of(df):
    return {tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_place_reports(enriched):
    assert rows_of(places.place_coverage(enriched)) == {
        ("enriched", 3, 75.0), ("with_barangay", 2, 66.67), ("with_municipality", 2, 66.67), ("with_psgc_code", 3, 100.0)}
    assert rows_of(places.place_distributions(enriched)) == {
        ("barangay", "Brgy", 2, 100.0, 1), ("municipality", "Muni", 2, 100.0, 1), ("province", "Prov", 3, 100.0, 1), ("region", "Reg", 3, 100.0, 1),
        ("match_level", "Barangay", 2, 66.67, 1), ("match_level", "Municipality", 1, 33.33, 2)}
    assert rows_of(places.place_region_crosstabs(enriched)) == {
        ("Reg", "infra_type", "Roads", 2), ("Reg", "infra_type", "Bridges", 1), ("Reg", "year", "2020", 1), ("Reg", "year", "2021", 2)}
    assert rows_of(places.place_cardinalities(enriched)) == {("place_barangay", 1), ("place_municipality", 1), ("place_province", 1), ("place_region", 1)}


def test_notes(enriched):
    assert rows_of(places.notes(enriched).select("contractId", "pos", "code", "severity")) == {
        ("A", 0, "MATCH_FOUND", "informational"), ("B", 0, "MISSING_REGION", "low"), ("B", 1, "DIRECT_MATCH_FOUND", "informational"),
        ("C", 0, "LOCATION_NOT_FOUND", "high"), ("C", 1, "MISSING_BIDDERS", "low")}
    assert rows_of(places.issue_filter(enriched)) == {("C", 0, "LOCATION_NOT_FOUND", "LOCATION_NOT_FOUND: z")}
    assert rows_of(places.issue_filter(enriched, ["MISSING_REGION"])) == {("B", 0, "MISSING_REGION", "MISSING_REGION: x")}
    assert rows_of(places.note_severities(enriched)) == {
        ("MATCH_FOUND", "informational"), ("MISSING_REGION", "low"), ("DIRECT_MATCH_FOUND", "informational"),
        ("LOCATION_NOT_FOUND", "high"), ("MISSING_BIDDERS", "low")}


def test_validation(enriched):
    assert rows_of(places.validate_enrichment(enriched)) == {("code_10_digits", 3, 1), ("all_levels", 2, 1), ("location_removed", 2, 1), ("notes_agree", 4, 1)}


GAZETTEER = [
    ("0100000000", "Ilocos Region", "Region", None, 0), ("0102800000", "Ilocos Norte", "Province", "0100000000", 1),
    ("0102802000", "Batac", "Municipality", "0102800000", 2), ("0102802001", "Poblacion", "Barangay", "0102802000", 3),
]


def test_matching_jobs(spark, tmp_path):
    """Contracts with a place of their own, with one to find, with one that has no code, and with none."""
    own = {"psgc_code": "0999", "barangay_name": "Kept"}
    text = "Paving of road, Barangay %s, Batac, Ilocos Norte"
    data = [{"contractId": "own", "description": text % "Poblacion", "psgc": own}, {"contractId": "found", "description": text % "Poblacion"},
            {"contractId": "no code", "description": text % "Sinantolan"}, {"contractId": "none"}]
    docs = [(i, f"{i}.json", datetime(2024, 1, 1), json.dumps({"data": d})) for i, d in enumerate(data)]
    spark.createDataFrame(docs, "doc_id long, path string, landed_at timestamp_ntz, body string").write.parquet(str(tmp_path / "detail_docs.parquet"))
    places_ = [*GAZETTEER, (None, "Sinantolan", "Barangay", "0102802000", 4)]
    spark.createDataFrame(places_, "psgc_id string, name string, type string, parent_psgc_id string, ord long").write.parquet(str(tmp_path / "gazetteer.parquet"))

    kept = {r.contractId: (r.psgc_source, r.psgc.psgc_code, r.psgc.barangay_name) for r in jobs.enrich_if_missing(spark, str(tmp_path)).collect()}
    assert kept == {"own": ("existing", "0999", "Kept"), "found": ("matched", "0102802001", "Poblacion"), "no code": ("unmatched", None, None), "none": ("unmatched", None, None)}

    inputs = {r.contractId: r for r in jobs.location_inputs_and_query(spark, str(tmp_path)).collect()}
    assert (inputs["found"].barangay.upper(), inputs["found"].municipality.upper()) == ("POBLACION", "BATAC")
    assert inputs["found"].search_query.upper().startswith("POBLACION, BATAC") and inputs["none"].search_query == ""

    looked = {r.contractId: (r.psgc_id, r.lookup, r.municipality_name) for r in jobs.place_lookup(spark, str(tmp_path)).collect()}
    assert looked["own"] == looked["found"] == ("0102802001", "found", "Batac")
    assert looked["no code"] == looked["none"] == (None, "no_code", None)

    codes = {}
    for r in jobs.quality_notes(spark, str(tmp_path)).orderBy("contractId", "pos").collect():
        codes.setdefault(r.contractId, []).append(r.code)
    assert "MATCH_FOUND" in codes["found"] and "NO_PSGC_ID" not in codes["found"]
    assert "NO_PSGC_ID" in codes["no code"] and "MATCH_FOUND" not in codes["no code"]
    assert {"MISSING_DESCRIPTION", "INSUFFICIENT_SEARCH_DATA", "LOCATION_NOT_FOUND"} <= set(codes["none"])


def test_exports(spark, tmp_path):
    """One contract that names its place and one that names none, read back from each export."""
    known = {"contractId": "C1", "description": "Paving of road, Barangay Poblacion, Batac, Ilocos Norte", "budget": 5.5, "location": {"province": "Ilocos Norte"},
             "components": [{"componentId": "k", "typeOfWork": "Paving", "province": "Ilocos Norte"}], "bidders": [{"name": "Lost"}, {"name": "Won", "isWinner": True}]}
    bodies = [json.dumps({"status": 200, "code": "OK", "data": known}), json.dumps({"data": {"contractId": "C2"}})]
    docs = [(i, f"{i}.json", datetime(2024, 1, 1), body) for i, body in enumerate(bodies)]
    spark.createDataFrame(docs, "doc_id long, path string, landed_at timestamp_ntz, body string").write.parquet(str(tmp_path / "detail_docs.parquet"))
    spark.createDataFrame(GAZETTEER, "psgc_id string, name string, type string, parent_psgc_id string, ord long").write.parquet(str(tmp_path / "gazetteer.parquet"))
    out = tmp_path / "out"
    assert {(r.export, r.rows) for r in jobs.enrich_and_export(spark, str(tmp_path), str(out)).collect()} == {("flat", 2), ("nested", 2), ("json", 2)}

    flat = {r.contractId: r for r in spark.read.parquet(str(out / "flat")).collect()}
    assert len(flat["C1"]) == 54
    assert (flat["C1"].psgc_code, flat["C1"].psgc_municipality_name, flat["C1"].psgc_region_name) == ("0102802001", "Batac", "Ilocos Region")
    assert (flat["C1"].budget, flat["C1"].bidders_count, flat["C1"].winner_name, flat["C1"].component_typeOfWork) == (5.5, 2, "Won", "Paving")
    assert json.loads(flat["C1"].components_json)[0]["componentId"] == "k"
    assert (flat["C2"].psgc_code, flat["C2"].components_json, flat["C2"].components_count, flat["C2"].winner_name) == (None, None, 0, None)

    nested = {r.contractId: r for r in spark.read.parquet(str(out / "nested")).collect()}
    assert len(nested["C1"]) == 24
    assert (nested["C1"].psgc.psgc_code, nested["C1"].location.province, nested["C1"].isLive) == ("0102802001", "Ilocos Norte", False)
    assert (nested["C2"].psgc.psgc_code, nested["C2"].location.region, nested["C2"].location.coordinates.verified) == (None, None, False)

    texts = {d["data"]["contractId"]: d for d in (json.loads(r.value) for r in spark.read.text(str(out / "json")).collect())}
    assert (texts["C1"]["status"], texts["C1"]["code"], texts["C1"]["data"]["psgc"]["barangay_name"]) == (200, "OK", "Poblacion")
    assert set(texts["C2"]) == {"data"} and any(n.startswith("LOCATION_NOT_FOUND") for n in texts["C2"]["data"]["misc_notes"])
