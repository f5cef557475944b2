"""Versions of contracts and the data dictionary on made-up records."""

from __future__ import annotations

from pyspark.sql import functions as F
from civicworks.operators.history import contract_history, contract_records
from civicworks.operators.places import place_reach


def test_versions_follow_the_loads(spark):
    store = spark.createDataFrame([("K", '{"data":{"contractId":"K","progress":1}}', 1), ("L", "broken", 2)],
                                  "contract_id string, json string, seq bigint")
    bodies = ['{"data":{"progress":1.0,"contractId":"K"}}', '{"data":{"contractId":"K","progress":2,"status":"On"}}',
              '{"data":{"contractId":"K","progress":1}}', '{"data":{"contractId":"L","progress":null}}', "{"]
    docs = spark.createDataFrame([(i, f"{i}.json", b) for i, b in enumerate(bodies)], "doc_id bigint, path string, body string")
    docs = docs.withColumn("landed_at", F.timestamp_seconds(F.col("doc_id") * 60))
    rows = contract_history(contract_records(store, docs)).orderBy("contractId", "version").collect()
    got = [(r.contractId, r.version, r.progress, r.status, r.changed_paths) for r in rows]
    assert got == [("K", 1, 1.0, None, []), ("K", 2, 2.0, "On", ["progress", "status"]),
                   ("K", 3, 1.0, None, ["progress", "status"]), ("L", 1, None, None, [])]
    assert rows[0].valid_from is None and rows[0].valid_to == rows[1].valid_from and rows[2].valid_to is None


def test_reach_counts_namesakes_once(spark):
    schema = "barangay_name string, municipality_name string, province_name string, region_name string"
    matched = spark.createDataFrame([("P", "M", "", None), ("P", "N", None, None), (None,) * 4], schema)
    known = spark.createDataFrame([("P", "M", "V", "R"), ("Q", "N", "V", "R"), ("P", "N", "V", "R")], schema)
    got = {tuple(r) for r in place_reach(matched, known).collect()}
    assert got == {("barangay", 2, 1, 2, 50.0), ("municipality", 2, 2, 2, 100.0), ("province", 0, 0, 1, 0.0), ("region", 0, 0, 1, 0.0)}
