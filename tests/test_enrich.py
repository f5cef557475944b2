"""Enrichment: hierarchy against reference SQL, the similarity and substring joins
against brute force on small made-up places, and whole-corpus invariants."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from civicworks.operators import matching as M
from civicworks.operators.gazetteer import resolve_hierarchy
from civicworks.plans import enrich as jobs
from civicworks.plans import enrich_sql as ref
from civicworks.sources.documents import current_contracts
from civicworks.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hierarchy_matches_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    cols, rows = duck_rows(tables, ref.GAZETTEER_HIERARCHY)
    assert_same_rows(jobs.gazetteer_hierarchy(spark, tables), cols, rows)


# A small made-up gazetteer: namesakes, a city under a region, a dangling parent and a cycle.
PLACES = [
    ("0100000000", "Ilocos Region", "Region", None, 0),
    ("0102800000", "Ilocos Norte", "Province", "0100000000", 1),
    ("0102801000", "Laoag", "City", "0102800000", 2),
    ("0102801001", "Poblacion", "Barangay", "0102801000", 3),
    ("0102802000", "Batac", "Municipality", "0102800000", 4),
    ("0102802001", "Poblacion", "Barangay", "0102802000", 5),
    ("0102802002", "San Nicolas", "Barangay", "0102802000", 6),
    ("0103000000", "Loose City", "city", "0100000000", 7),
    ("0199999001", "Dangling", "Barangay", "0199999999", 8),
    ("0188800001", "Cycle A", "Barangay", "0188800002", 9),
    ("0188800002", "Cycle B", "Municipality", "0188800001", 10),
    ("0102802003", "Piñas", "Barangay", "0102802000", 11),
]
QUERIES = [
    ("q1", "POBLACION", "BATAC", None), ("q2", "POBLACON", None, None), ("q3", None, "LAOAG CITY", None),
    ("q4", None, None, "ILOCOS NORTE"), ("q5", "SAN NICOLAS", "BATAC", "ILOCOS NORTE"), ("q6", None, None, None),
    ("q7", "PINAS", None, None), ("q8", "ZZZ", None, None), ("q9", "", "batac", None),
    ("typo", "PNIAS", None, None), ("upper", "ZZZ", "BATAC", "ILOCOS NORTE"), ("edge", "DANG", None, None), ("short", None, "BATCA", None),
]


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def key(s):
    if s is None:
        return None
    folded = s.upper().replace("Ñ", "N")
    return " ".join(folded.split())


def brute_force(resolved, threshold=60.0, k=5, queries=QUERIES):
    out = {}
    for qid, b, m, p in queries:
        q = {"barangay": key(b), "municipality": key(m), "province": key(p)}
        levels = [lv for lv in ("barangay", "municipality", "province") if q[lv]]
        if not levels:
            continue
        finest = levels[0]
        scored = []
        for r in resolved:
            t = (r["location_type"] or "").lower()
            own = {"barangay": "barangay", "municipality": "municipality", "city": "municipality",
                   "province": "province"}.get(t)
            if own != finest:
                continue
            total = 0.0
            for lv in levels:
                a, c = q[lv], key(r[f"{lv}_name"])
                total += 100.0 * (1 - lev(a, c) / max(len(a), len(c))) if c else 0.0
            score = total / len(levels)
            if score >= threshold:
                scored.append((-score, r["ord"], r["psgc_code"], score))
        scored.sort()
        if scored:
            top = scored[:k]
            out[qid] = (top[0][2], round(top[0][3], 6), len(top))
    return out


def test_similarity_join_matches_brute_force(spark):
    g = spark.createDataFrame(PLACES, "psgc_id string, name string, type string, parent_psgc_id string, ord long")
    resolved = resolve_hierarchy(g).cache()
    q = spark.createDataFrame(QUERIES, "qid string, barangay string, municipality string, province string")
    got = {r.qid: (r.psgc_id, round(r.score, 6), r.n_matches) for r in M.fuzzy_match(q, resolved).collect()}
    want = brute_force([r.asDict() for r in resolved.collect()])
    assert got == want
    assert got["typo"][0] == "0102802003" and "upper" in got and "short" in got
    assert got["q1"][0] == "0102802001" and got["q7"][0] == "0102802003" and "q8" not in got


def test_substring_join_matches_brute_force(spark):
    g = spark.createDataFrame(PLACES, "psgc_id string, name string, type string, parent_psgc_id string, ord long")
    names = ["POBLACION", "NICOLAS", "LA", "A", "CYCLE", "NOWHERE", "ñas"]
    q = spark.createDataFrame([(n, n) for n in names], "qid string, search_name string")
    got = {r.qid: (r.psgc_id, r.n_matches) for r in M.direct_match(q, g).collect()}
    want = {}
    for n in names:
        hits = [(o, pid) for pid, name, _, _, o in PLACES if n.upper() in name.upper()]
        if hits:
            want[n] = (min(hits)[1], len(hits))
    assert got == want


def test_enrichment_keeps_every_contract_and_hits_every_branch(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    n = current_contracts(read_table(spark, tables, "detail_docs")).count()
    cascade = jobs.location_match_cascade(spark, tables)
    assert cascade.count() == n
    methods = {r.match_method for r in cascade.select("match_method").distinct().collect()}
    assert {"fuzzy", "direct", None} <= methods
    codes = {r.code for r in jobs.issue_code_counts(spark, tables).collect()}
    assert {"MATCH_FOUND", "MISSING_COORDINATES", "PROJECT_DETAILS_EXTRACTED"} <= codes
    checks = {r.check: r.n_failed for r in jobs.enrichment_validation(spark, tables).collect()}
    assert checks
    enriched = jobs.enrich_contracts(spark, tables)
    assert enriched.count() == n
    assert enriched.where(F.col("psgc.psgc_code").isNotNull() & ~F.col("psgc.psgc_code").rlike("^[0-9]{10}$")).count() == 0


def test_places_are_scored_only_where_name_lengths_allow_it(spark):
    """Homes that are only just near enough need an equal barangay, so far longer names below them are never scored."""
    upper = {"p_municipality": "BAGO", "p_province": "RAMO", "level": "barangay"}
    q = spark.createDataFrame([("q", "SILIN", "BAGO", "TAKA", "barangay")], "qid string, q_barangay string, q_municipality string, q_province string, level string")
    names = ["SILIN", "SILIM", "SILIN NORTE DISA", "KA"]
    p = spark.createDataFrame([{"psgc_id": n, "ord": i, "p_barangay": n, **upper} for i, n in enumerate(names)],
                              "psgc_id string, ord long, p_barangay string, p_municipality string, p_province string, level string")
    got = {r.psgc_id: round(r.score, 6) for r in M._scored(q, p, 60.0).collect()}
    assert got == {"SILIN": 75.0, "SILIM": round(205 / 3, 6)}


def test_places_of_a_near_province_are_scored_only_if_their_names_allow_it(spark):
    """A query for a municipality and a province skips the province's municipalities that are far from its name."""
    q = spark.createDataFrame([("q", "", "BAGO", "RAMO", "municipality")], "qid string, q_barangay string, q_municipality string, q_province string, level string")
    p = spark.createDataFrame([(n, i, "", n, "RAMO", "municipality") for i, n in enumerate(["BAGO", "BAGU", "TULISEN DAKI"])],
                              "psgc_id string, ord long, p_barangay string, p_municipality string, p_province string, level string")
    assert {r.psgc_id: r.score for r in M._scored(q, p, 80.0).collect()} == {"BAGO": 100.0, "BAGU": 87.5}


def test_places_named_exactly_are_not_searched_for_everywhere(spark, monkeypatch):
    """Made-up places and queries, some with swapped letters or levels left out, against brute force."""
    draw = random.Random(5)
    names = ["".join(s) for s in itertools.product(["BA", "LO", "TI", "MAG"], ["KU", "SI", "RAN"], ["", "DA", "GO"])]
    places = [(f"{i:010d}", "Barangay", i, *home, b) for i, (home, b) in enumerate(
        (home, b) for home in [(p, m) for p in draw.sample(names, 3) for m in draw.sample(names, 4)] for b in draw.sample(names, 7))]
    towns = [(f"9{i:09d}", "Municipality", 1000 + i, *home, None) for i, home in enumerate(sorted({row[3:5] for row in places}))]
    resolved = spark.createDataFrame(places + towns, "psgc_code string, location_type string, ord long, province_name string, "
                                     "municipality_name string, barangay_name string").cache()

    def odd(name):
        i = draw.randrange(len(name) - 1)
        return draw.choice([name, name[:i] + name[i + 1] + name[i] + name[i + 2:], draw.choice(names), name + " DEO", None])

    exact = [(f"exact{r[0]}", r[5], r[4], r[3]) for r in places[::9]]
    queries = exact + [(f"odd{i}", odd(r[5]), odd(r[4]), odd(r[3])) for i, r in enumerate(draw.choices(places, k=150))]
    searched, scored = [], M._scored

    def watched(q, *args):
        searched.extend(r.qid for r in q.select("qid").collect())
        return scored(q, *args)

    monkeypatch.setattr(M, "_scored", watched)
    q = spark.createDataFrame(queries, "qid string, barangay string, municipality string, province string")
    got = {r.qid: (r.psgc_id, round(r.score, 6), r.n_matches) for r in M.fuzzy_match(q, resolved).collect()}
    assert got == brute_force([r.asDict() for r in resolved.collect()], queries=queries)
    assert searched and not [x for x in searched if x.startswith("exact")]
