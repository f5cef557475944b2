"""Jobs over a few made-up documents, pages and ledgers, with results worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from civicworks.plans import attempts, loads, profile

DAY = datetime(2024, 1, 1)


def contract(cid, year, infra, location=None, works=(), **more):
    parts = [{"componentId": f"{cid}-{i}", "typeOfWork": w, "province": "P9"} for i, w in enumerate(works)]
    data = {"contractId": cid, "infraYear": year, "infraType": infra, "location": location, "components": parts} | more
    return json.dumps({"data": {k: v for k, v in data.items() if v is not None}})


DOCS = [
    (1, "in/C1.json", DAY, contract("C1", "2020", "Roads", {"region": "R1", "province": "P1"}, ["Paving", "Paving"])),
    (2, "in/C2.json", DAY, contract("C2", "2021", "Roads", {"region": "R1", "province": "P2"}, ["Drainage"])),
    (3, "in/C3.json", DAY, contract("C3", "2021", "Bridges", {"region": "R2"})),
    (4, "in/sub/C4.json", DAY, contract("C4", "2021", "")),
    (5, "in/none.json", DAY, contract(None, "2019", "Roads")),
    (6, "old/C1.json", datetime(2023, 1, 1), contract("C1", "1999", "Dams", None, ["Old"])),
    (7, "in/bad.txt", DAY, '{"data": {"contractId": "C7"}'),
    (8, "in/empty.json.json", DAY, '{"data": null}'),
]
LINES = [
    (1, "success_ids.txt", " C1\r"), (2, "success_ids.txt", "C9"), (3, "success_ids.txt", "C9"), (4, "success_ids.txt", " \t"),
    (5, "done_pages.txt", "+2"), (6, "done_pages.txt", "002"), (7, "done_pages.txt", "2.0"), (8, "failed_pages.txt", "-7"),
]
FIRST = {"contractId": "C1", "status": "Open", "budget": 1e3, "category": "Roads", "note": "P9", "location": {"region": "R1", "province": "P1"}}
PAGES = [
    ("p1", 1, 100, DAY, json.dumps({"data": {"data": [FIRST, {"contractId": "C2", "status": "Done"}]}})),
    ("p1", 1, 100, datetime(2023, 1, 1), json.dumps([{"contractId": "C0"}])),
    ("p5", 5, 100, DAY, json.dumps([{"contractId": "C1", "status": "Shut"}, {"contractId": ""}])),
    ("p3", 3, 50, DAY, json.dumps([{"contractId": "C3"}])),
]
STORE = [("C1", "{}", 1), ("C8", "{}", 2)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in [
        ("detail_docs", DOCS, "doc_id long, path string, landed_at timestamp_ntz, body string"),
        ("ledger_lines", LINES, "line_id long, ledger string, line string"),
        ("listing_pages", PAGES, "page_file string, page long, page_limit long, fetched_at timestamp_ntz, body string"),
        ("raw_store", STORE, "contract_id string, json string, seq long"),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


BOARDS = {
    ("infra_10", 1, "Roads", 3, 75.0), ("infra_10", 2, "Bridges", 1, 25.0), ("infra_3", 1, "Roads", 3, 75.0), ("infra_3", 2, "Bridges", 1, 25.0),
    ("work_15", 1, "Paving", 2, 66.67), ("work_15", 2, "Drainage", 1, 33.33), ("work_5", 1, "Paving", 2, 66.67), ("work_5", 2, "Drainage", 1, 33.33),
    ("region_5", 1, "R1", 2, 66.67), ("region_5", 2, "R2", 1, 33.33), ("province_5", 1, "P1", 1, 50.0), ("province_5", 2, "P2", 1, 50.0),
}


def test_group_examples(spark, tables):
    got = {(r.dimension, r.value, r["rank"]): (r.contractId, r.componentId) for r in profile.group_examples(spark, tables).collect()}
    assert got == {
        ("region", "R1", 1): ("C1", None), ("region", "R1", 2): ("C2", None), ("region", "R2", 1): ("C3", None),
        ("year", "2019", 1): ("Unknown", None), ("year", "2020", 1): ("C1", None), ("year", "2021", 1): ("C2", None),
        ("year", "2021", 2): ("C3", None), ("year", "2021", 3): ("C4", None), ("infra_type", "Bridges", 1): ("C3", None),
        ("infra_type", "Roads", 1): ("C1", None), ("infra_type", "Roads", 2): ("C2", None), ("infra_type", "Roads", 3): ("Unknown", None),
        ("work_type", "Paving", 1): ("C1", "C1-0"), ("work_type", "Paving", 2): ("C1", "C1-1"), ("work_type", "Drainage", 1): ("C2", "C2-0"),
    }


def test_listing_page_load(spark, tables):
    got = loads.listing_page_load(spark, tables).select("page", "pos", "contractId", "status", "budget", "location_province", "location_region")
    assert rows_of(got) == sorted([
        (1, 0, "C1", "Open", 1000.0, "P1", "R1"), (1, 1, "C2", "Done", None, None, None),
        (5, 0, "C1", "Shut", None, None, None), (5, 1, "", None, None, None, None),
    ], key=repr)


def test_load_reconciliation(spark, tables):
    report = loads.load_reconciliation(spark, tables).first().asDict()
    extra = ["C2", "C3", "C4", "bad.txt", "empty.json", "none"]
    assert report == {
        "ledger_total": 2, "files_total": 7, "matched": 1, "missing": 1, "extra": 6, "completion_pct": 50.0, "missing_ids": ["C9"], "extra_ids": extra,
    }


def test_ledger_append(spark, tmp_path):
    """Made-up attempts; a second run adds its lines and leaves the first ones alone."""
    tries = [("7", 200, None), ("8", 500, None), ("C1", 200, None), ("C2", None, "timeout"), ("C3", 404, None), ("C3", 200, None)]
    rows = [(i, "run", DAY.replace(hour=i), key, "client", None, status, "application/json", "{}", error, 0) for i, (key, status, error) in enumerate(tries)]
    schema = ("attempt_id long, run_id string, ts timestamp_ntz, key string, client_id string, route_id string, status int, "
              "content_type string, body string, error string, n_items long")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "fetch_attempts.parquet"))
    ledgers = str(tmp_path / "ledgers")
    lines = {("7", "done_pages.txt"), ("8", "failed_pages.txt"), ("C1", "success_ids.txt"), ("C2", "failed_ids.txt"), ("C3", "success_ids.txt")}
    for run in (1, 2):
        assert {(r.line, r.ledger) for r in attempts.ledger_append(spark, str(tmp_path), ledgers).collect()} == lines
        assert sorted((r.value, r.ledger) for r in spark.read.text(ledgers).collect()) == sorted([*lines] * run)
