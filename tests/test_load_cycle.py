"""A whole load cycle on a few made-up pages, ledger lines, stored texts and documents."""

from __future__ import annotations

import json
import os

from civicworks.plans.loads import load_cycle


def text(contract_id, **more):
    return json.dumps({"data": {"contractId": contract_id, **more}})


def test_two_cycles(spark, tmp_path):
    pages = tmp_path / "pages"
    os.makedirs(pages / "older")
    listed = [["new", "stored", "broken"], ["listed only", "done, never stored", "new"]]
    for i, ids in enumerate(listed, 1):
        (pages / ("older" if i == 2 else "") / f"dump-page-{i}-100.json").write_text(json.dumps({"data": [{"contractId": c} for c in ids]}, indent=1))
    (pages / "notes.json").write_text('[{"contractId": "no page"}]')
    keys = ["stored", " broken\r", "done, never stored", "", "ledger only"]
    lines = spark.createDataFrame([(i, "success_ids.txt", k) for i, k in enumerate(keys)], "line_id long, ledger string, line string")
    store = spark.createDataFrame([("stored", text("stored"), 1), ("broken", "{}", 2), ("untouched", text("untouched"), 3), ("equal", text("equal"), 4)],
                                  "contract_id string, json string, seq long")
    docs = [text("new"), text("stored", progress=5), text("equal"), '{"data": null}', "<html>"]
    docs = spark.createDataFrame([(i, f"details/{i}.json", "2026-03-01", d) for i, d in enumerate(docs)], "doc_id long, path string, landed_at string, body string")
    docs = docs.withColumn("landed_at", docs.landed_at.cast("timestamp"))

    got = load_cycle(spark, str(pages), lines, store, docs, str(tmp_path / "one"))
    assert {r.contract_id: tuple(r)[1:] for r in got.collect()} == {
        "new": (True, False, "inserted", "fetch"), "stored": (True, True, "replaced", "none"), "equal": (False, False, "same", "none"),
        "untouched": (False, False, "kept", "none"), "broken": (True, True, "kept", "refetch"), "listed only": (True, False, "absent", "fetch"),
        "done, never stored": (True, True, "absent", "refetch"), "ledger only": (False, True, "absent", "refetch")}
    tables = {name: spark.read.parquet(str(tmp_path / "one" / name)) for name in ("listings", "quarantine", "reconciliation", "to_fetch", "snapshot")}
    assert {name: t.count() for name, t in tables.items()} == {"listings": 6, "quarantine": 2, "reconciliation": 1, "to_fetch": 5, "snapshot": 5}

    again = load_cycle(spark, str(pages), lines, tables["snapshot"], docs, str(tmp_path / "two"))
    assert {r.change for r in again.collect()} == {"same", "kept", "absent"}
