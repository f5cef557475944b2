"""The whole pipeline on a small table: what goes, what stays, and what its stages return."""

from __future__ import annotations

import os

from corpus_pipeline import COLUMNS, STAGES, one_of_each, run


def test_stages_on_odd_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet").cache()
    before = docs.count()
    for _, stage in STAGES[:3]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == COLUMNS
        after = docs.count()
        assert 0 < after <= before
        before = after
    assert all(stage(spark, docs.limit(0), tables).count() == 0 for _, stage in STAGES)


def test_one_row_of_each_group(spark):
    """Made-up documents with repeated and missing ids."""
    texts = {"a": "the harbour wall was raised by two metres last year", "b": "seven bridges cross the river north of town", "c": "rain filled every ditch along the new road"}
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (2, "a", "x"), (None, "b", "x"), (None, "b", "x"), (None, "b", "y"), (3, "c", "x")]
    docs = spark.createDataFrame([(i, texts[t], "en", source, len(texts[t])) for i, t, source in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = one_of_each(spark, docs, "")
    assert kept.columns == COLUMNS
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(texts["a"], 1), (texts["b"], None), (texts["c"], 3)])


def test_run(spark, data_root):
    coded = run(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(coded) > 300 and all(r.n_tokens == len(r.ids) for r in coded)
