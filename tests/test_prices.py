"""Workload and price reports over made-up contracts, against plain Python."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from statistics import median

import pytest

from civicworks.plans import spending

AMOUNTS = [100, 1e3, "1,250.50", " 80 ", "", None, "n/a", "1e3", True, 0, 12.5, ".5", "7.", "1.2.3"]
READ = [100, 1000, 1250.5, 80, None, None, None, None, None, 0, 12.5, 0.5, 7, None]


def made_up(rng, i):
    start = date(2020, 1, 1) + timedelta(days=rng.randrange(60))
    end = start + timedelta(days=rng.randrange(-3, 40))
    approved, awarded = rng.randrange(len(AMOUNTS)), rng.randrange(len(AMOUNTS))
    bidders = [{"name": rng.choice(["Acme  Co", " acme co", "Bolt", "Cord", " ", None]), "isWinner": rng.random() < 0.5} for _ in range(rng.randrange(4))]
    data = {
        "contractId": f"C{i}", "infraType": rng.choice(["Roads", "Bridges", "", None]), "budget": rng.choice([None, 0, 10, 20.5, 30, 40]),
        "startDate": rng.choice([str(start), f"{start}T00:00", "2020-02-30", "soon", None]) if rng.random() < 0.3 else str(start),
        "completionDate": str(end), "bidders": bidders, "components": [{"typeOfWork": rng.choice(["Paving", "Paving", "Drainage", ""])}] * rng.randrange(3),
    }
    return data, approved, awarded


@pytest.fixture(scope="module")
def contracts(spark, tmp_path_factory):
    rng = random.Random(5)
    made = [made_up(rng, i) for i in range(400)]
    folder = str(tmp_path_factory.mktemp("prices"))
    rows = []
    for i, (data, approved, awarded) in enumerate(made):
        procurement = {"abc": AMOUNTS[approved], "awardAmount": AMOUNTS[awarded]}
        rows.append((i, f"{i}.json", datetime(2024, 1, 1), json.dumps({"data": data | {"procurement": procurement}})))
    spark.createDataFrame(rows, "doc_id long, path string, landed_at timestamp_ntz, body string").write.parquet(f"{folder}/detail_docs.parquet")
    return folder, [data | {"approved": READ[a], "awarded": READ[b]} for data, a, b in made]


def firm(name):
    return " ".join((name or "").split()).upper() or None


def day(text):
    try:
        return date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


def test_firm_workload(spark, contracts):
    folder, rows = contracts
    won = {}
    for c in rows:
        winner = next((firm(b["name"]) for b in c["bidders"] if b["isWinner"]), None)
        if winner:
            won.setdefault(winner, []).append((day(c["startDate"]), day(c["completionDate"]), c["budget"] or 0))
    expected = {}
    for name, works in won.items():
        runs = lambda d: [w for w in works if w[0] and w[1] and w[0] <= d <= w[1]]
        days = [date(2020, 1, 1) + timedelta(days=i) for i in range(120)]
        best = max(days, key=lambda d: (len(runs(d)), -d.toordinal()))
        expected[name] = (len(works), len(runs(best)), best, sum(w[2] for w in runs(best)))
    assert {r.firm: tuple(r)[1:] for r in spending.firm_workload(spark, folder).collect()} == expected


def test_budget_benchmark(spark, contracts):
    folder, rows = contracts
    priced = {i: (c["components"][0]["typeOfWork"], c["budget"]) for i, c in enumerate(rows) if c["budget"] and c["components"] and c["components"][0]["typeOfWork"]}
    got = {r.doc_id: r for r in spending.budget_benchmark(spark, folder).collect()}
    assert set(got) == set(priced)
    for i, (work, budget) in priced.items():
        peers = [b for w, b in priced.values() if w == work]
        assert (got[i].n_peers, got[i].median_budget) == (len(peers), median(peers))
        assert got[i].pct_below == pytest.approx(100 * sum(b < budget for b in peers) / len(peers))
        assert got[i].ratio == pytest.approx(budget / median(peers))


def test_award_discounts(spark, contracts):
    folder, rows = contracts
    groups = {}
    for c in rows:
        groups.setdefault((c["infraType"] or "", len({firm(b["name"]) for b in c["bidders"]} - {None})), []).append((c["approved"], c["awarded"]))
    got = {(r.infraType, r.n_bidders): r for r in spending.award_discounts(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        priced = [(a, b) for a, b in amounts if a and b]
        assert (got[key].n_contracts, got[key].n_priced) == (len(amounts), len(priced))
        if priced:
            approved, awarded = map(sum, zip(*priced))
            assert (got[key].approved, got[key].awarded, got[key].pct_saved) == pytest.approx((approved, awarded, 100 * (1 - awarded / approved)))
            assert got[key].median_pct_saved == pytest.approx(median(100 * (1 - b / a) for a, b in priced))
        else:
            assert (got[key].approved, got[key].awarded, got[key].pct_saved, got[key].median_pct_saved) == (0, 0, None, None)
