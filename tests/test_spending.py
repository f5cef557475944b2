"""Spending and bidding reports on a few made-up contracts, with results worked out by hand."""

from __future__ import annotations

import pytest

from civicworks.operators import spending

ROWS = [  # region, year, type, budget, paid, bidders (name, won)
    ("Region I", "2024", "Roads", 10.0, 5.0, [("Acme  Works", True), ("Bolt", False)]),
    ("Region I", "2024", None, 30.0, None, [("bolt ", True), ("ACME WORKS", True), ("Bolt", None)]),
    (None, "", "Roads", None, 1.0, [("Crane", False), (" ", True)]),
    ("Region I", "2023", "Roads", 20.0, 2.0, None),
]


@pytest.fixture(scope="module")
def contracts(spark):
    rows = [((r[0],), *r[1:]) for r in ROWS]
    return spark.createDataFrame(rows, "location struct<region: string>, infraYear string, infraType string, "
                                       "budget double, amountPaid double, bidders array<struct<name: string, isWinner: boolean>>")


def test_every_level_adds_up(contracts):
    rows = spending.spending_totals(contracts).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(got) == len(rows)
    region = next(r.region for r in rows if r.region)
    assert got[None, None, None] == (4, 60.0, 8.0)
    assert got[region, "2024", ""] == (1, 30.0, 0.0)
    assert got["", "", "Roads"] == (1, 0.0, 1.0)
    assert got[region, None, "Roads"] == (2, 30.0, 7.0)
    for level in range(8):
        rows = [v for k, v in got.items() if all((x is None) == bool(level >> i & 1) for i, x in enumerate(k))]
        assert tuple(map(sum, zip(*rows))) == (4, 60.0, 8.0)


def test_first_winner_takes_the_contract(contracts):
    got = [tuple(r)[1:] for r in spending.region_firm_awards(contracts).orderBy("firm").collect()]
    assert got == [("ACME WORKS", 1, 10.0, 25.0), ("BOLT", 1, 30.0, 75.0)]


def test_pairs_count_a_firm_once_per_contract(contracts):
    got = [tuple(r) for r in spending.cobidding_pairs(contracts).collect()]
    assert got == [("ACME WORKS", "BOLT", 2, 2, 1, 2, 2, 1.0)]
