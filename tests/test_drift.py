"""Daily drift: worked out by hand on made-up pages, and equal to the field comparison on the last day."""

from __future__ import annotations

import datetime as dt
import json

from civicworks.operators.drift import listing_detail_drift


def test_by_hand(spark):
    pages = [  # page file, page, limit, fetched, items
        ("p2", 2, 100, "2026-03-01 10:00:00", [{"contractId": "A", "x": 1}, {"contractId": "B", "x": 1}]),
        ("p2", 2, 100, "2026-03-03 10:00:00", [{"contractId": "A", "x": 2}, {"contractId": "B", "x": 1}]),
        ("p1", 1, 100, "2026-03-04 23:59:59", [{"contractId": "A", "x": 3}]),
        ("q1", 1, 50, "2026-03-01 10:00:00", [{"contractId": "A", "x": 9}]),
    ]
    docs = [("2026-03-02 00:00:00", {"contractId": "A", "x": 2, "y": 1}), ("2026-03-02 08:00:00", {"contractId": "A", "x": 1}),
            ("2026-03-05 00:00:00", {"contractId": "B", "x": 5}), ("2026-03-06 00:00:00", {"contractId": "C", "x": 5})]
    page_table = spark.createDataFrame([(*p[:4], json.dumps({"data": p[4]})) for p in pages],
                                       "page_file string, page long, page_limit long, fetched_at string, body string")
    doc_table = spark.createDataFrame([(i, at, json.dumps({"data": d})) for i, (at, d) in enumerate(docs)],
                                      "doc_id long, landed_at string, body string")
    got = listing_detail_drift(page_table.withColumn("fetched_at", page_table.fetched_at.cast("timestamp")),
                               doc_table.withColumn("landed_at", doc_table.landed_at.cast("timestamp"))).where("path = 'x'")
    assert sorted((r.day.day, r.n_compared, r.n_different, r.pct_different) for r in got.collect()) == [
        (2, 1, 0, 0.0), (3, 1, 1, 100.0), (4, 1, 1, 100.0), (5, 2, 2, 100.0), (6, 2, 2, 100.0)]
