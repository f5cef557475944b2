"""Which landed texts count as one JSON object. All bodies are made up for the test."""

from __future__ import annotations

import pytest

from civicworks.sources.documents import current_contracts, document_status

GOOD = '{"data":{"contractId":"A1","infraType":"Roads"}}'
BODIES = {
    GOOD: None,
    " \n" + GOOD + "\r\n ": None,
    '{"data":{"contractId":"A1","progress":1,"progress":2}}': None,  # a repeated member name is still JSON
    GOOD + " trailing": "unparsable",
    GOOD + GOOD: "unparsable",
    GOOD + "}": "unparsable",
    GOOD[:-1]: "unparsable",
    GOOD[:-4]: "unparsable",
    GOOD.replace('"', "'"): "unparsable",
    "[" + GOOD + "]": "unparsable",
    "": "unparsable",
    "{ }": "no_data",
    '{"data":null}': "no_data",
    '{"data":[{"contractId":"A1"}]}': "no_data",
    '{"data":"{}"}': "no_data",
    '{"data":{}}': "no_contract_id",
    '{"data":{"contractId":""}}': "no_contract_id",
    '{"data":{"contractId":17}}': "no_contract_id",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"d/{i}.json", body) for i, body in enumerate(BODIES)]
    return spark.createDataFrame(rows, "doc_id bigint, path string, body string").selectExpr(
        "*", "TIMESTAMP'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, doc_id) AS landed_at")


def test_status_of_each_body(docs):
    got = {r.body: (r.reason, r.contract_id) for r in document_status(docs).collect()}
    assert got == {body: (reason, None if reason else "A1") for body, reason in BODIES.items()}


def test_profiles_leave_out_what_quarantine_sets_apart(docs):
    bad = {i for i, reason in enumerate(BODIES.values()) if reason in ("unparsable", "no_data")}
    assert not bad & {r.doc_id for r in current_contracts(docs).select("doc_id").collect()}
    assert current_contracts(docs).where("contractId = 'A1'").count() == 1
