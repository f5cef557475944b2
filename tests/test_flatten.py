"""Flat tables from nested records."""

from __future__ import annotations

import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from civicworks.operators.flatten import flatten_struct, typed_records

SCHEMA = "id int, a struct<b: struct<c: struct<d: int, `x.y`: string>>, l: array<struct<e: int, f: string>>>, a_l string, A_L int, m map<string, int>"
ROWS = [(1, (((5, "u"),), [(1, None), (2, "v")]), "own", 7, {"k": 1}), (2, None, None, None, None), (2, ((None,), []), "", 0, {})]


def test_lists_as_json(spark):
    flat = flatten_struct(spark.createDataFrame(ROWS[:1], SCHEMA.replace("A_L", "A_B_C_D")).drop("a_l"))
    assert flat.columns == ["id", "a_b_c_d", "a_b_c_x.y", "a_l", "A_B_C_D_2", "m"]
    row = flat.first()
    assert tuple(row)[:3] == (1, 5, "u") and row[4] == 7
    assert json.loads(row.a_l) == [{"e": 1, "f": None}, {"e": 2, "f": "v"}] and json.loads(row.m) == {"k": 1}


def test_lists_kept(spark):
    one, two, three = flatten_struct(spark.createDataFrame(ROWS, SCHEMA.replace(", A_L int", ", z int")), ".", False).collect()
    assert one.asDict() == {"id": 1, "a.b.c.d": 5, "a.b.c.x.y": "u", "a.l": [Row(e=1, f=None), Row(e=2, f="v")], "a_l": "own", "z": 7, "m": {"k": 1}}
    assert list(two)[1:] == [None] * 6
    assert three["a.l"] == [] and three["a.b.c.d"] is None


def test_records_of_any_shape(spark):
    texts = ['{"a": 1, "b": {"c": null}}', '{"a": 2.5, "b": {"c": "x", "d": [1, {"e": 2}]}, "new": true}', "{}"]
    records = spark.createDataFrame([(t,) for t in texts], "t string").select(F.parse_json("t").alias("record"))
    rows = flatten_struct(typed_records(records).select("record.*")).collect()
    assert [float(r.a) if r.a is not None else None for r in rows] == [1.0, 2.5, None]
    assert [r.b_c for r in rows] == [None, "x", None] and rows[1].new is True
    assert json.loads(rows[1].b_d) == [1, {"e": 2}]
