"""Match accuracy on made-up matches and surveys, and as a whole on the tables."""

from __future__ import annotations

from civicworks.operators.places import MATCH_BANDS, match_accuracy
from civicworks.plans.enrich import place_match_accuracy


def test_by_hand(spark):
    matches = [("a", "q", "fuzzy", 60.0, "1"), ("b", "q", "fuzzy", 100.0, "2"), ("c", "q", "fuzzy", 90.0, "3"), ("d", "q", "direct", None, "4"),
               ("e", "q", None, None, None), ("f", "", None, None, None), ("g", "q", "fuzzy", 69.99, "7"), ("h", "q", "fuzzy", 80.0, "8")]
    table = spark.createDataFrame([(*m[:4], (m[4],)) for m in matches],
                                  "contractId string, search_query string, match_method string, score double, psgc struct<psgc_code: string>")
    surveys = [(1, "a", "1", "2026-01-01"), (2, "b", "2", "2026-01-01"), (3, "b", "9", "2026-01-02"), (4, "c", "x", "2026-01-02"), (5, "c", "3", "2026-01-02"),
               (6, "d", "4", "2026-01-01"), (7, "e", "5", "2026-01-01"), (8, "f", "6", "2026-01-01"), (9, "g", "0", "2026-01-01"),
               (10, "h", "8", "2026-01-01"), (11, "h", None, "2026-02-01"), (12, "never landed", "1", "2026-01-01")]
    got = match_accuracy(table, spark.createDataFrame(surveys, "survey_id long, contract_id string, psgc_id string, surveyed_at string")).collect()
    counts = {(r.method, r.score_band): (r.n, r.n_agree, r.pct_agree) for r in got}
    assert counts == {("similarity", "60-70"): (2, 1, 50.0), ("similarity", "70-80"): (0, 0, 0.0), ("similarity", "80-90"): (0, 0, 0.0),
                      ("similarity", "90-100"): (2, 1, 50.0), ("direct", "none"): (1, 1, 100.0), ("unmatched", "none"): (1, 0, 0.0), ("no_terms", "none"): (1, 0, 0.0)}
    assert {r.n_surveyed for r in got} == {7}


def test_all_contracts(spark, odd):
    got = place_match_accuracy(spark, odd).collect()
    assert sorted((r.method, r.score_band) for r in got) == sorted(MATCH_BANDS)
    assert sum(r.n for r in got) == got[0].n_surveyed > 0
