"""Learned operators on made-up texts: accuracy on texts that training has not seen, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicworks.llm.ftrl import sigmoid, train
from civicworks.llm.language import codewords, document_languages, language, train_language
from civicworks.llm.quality import document_quality, quality_score, train_quality
from civicworks.llm.toxicity import document_toxicity, toxicity, train_toxicity

ODD = [None, "", " \n", "12 34 !!", "a" * 50_000, "e"]


def texts(rng, letters, n, extra=()):
    """Made-up texts of random words over some letters."""
    words = ["".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(200)]
    return [" ".join(rng.choices(words, k=60) + list(extra)) for _ in range(n)]


def test_code_has_distinct_rows_far_apart():
    for classes in (2, 3, 4, 9, 40):
        code = codewords(classes)
        apart = [(code[i] != code[j]).mean() for i in range(classes) for j in range(i)]
        assert code.shape[0] == classes and min(apart) >= 0.4


def test_updates_learn_a_sparse_rule():
    rng = np.random.default_rng(0)
    rows = [(np.unique(rng.integers(0, 500, 20)), None) for _ in range(800)]
    rows = [(at, np.ones(len(at))) for at, _ in rows]
    labels = np.array([float((at < 25).any()) for at, _ in rows])
    weights = train(rows[:600], labels[:600], 500, passes=10, rate=1.0, l1=1.0)
    scores = np.array([sigmoid(weights[at] @ x) for at, x in rows[600:]])
    assert ((scores > 0.5) == (labels[600:] > 0)).mean() > 0.85


def test_language(spark):
    rng = random.Random(0)
    rows = [(t, lang) for lang, letters in (("xx", "abcde"), ("yy", "defgh"), ("zz", "àéîõü")) for t in texts(rng, letters, 60)]
    rows = [(i, t, lang, "clash") for i, (t, lang) in enumerate(rows)] + [(900, None, "xx", ""), (901, "abc", None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = train_language(df.where("doc_id % 2 = 0"))
    got = df.where("doc_id % 2 = 1 and lang is not null").select("lang", language(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in got) and len(got) == 90
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select("text", language(F.col("text"), model).alias("p")).collect()
    assert [r.p.lang_pred == "und" for r in odd] == [True, True, True, True, False, False]
    assert train_language(df.limit(0)) == {}
    assert spark.range(1).select(language(F.lit("abc"), {}).alias("p")).first().p.lang_pred == "und"


def test_quality(spark):
    rng = random.Random(1)
    good, bad = texts(rng, "abcdefgh", 100), [t.replace(" ", "### ") for t in texts(rng, "abcdefgh", 100)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100), "clash") for i in range(0, 200, 2)] + [(1, None, "")], "doc_id long, quality int, text string")
    weights = train_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), weights).alias("s")).collect()}
    assert all((scores[i] > 0.5) == (i < 100) for i in range(1, 200, 2))
    assert np.array_equal(weights, train_quality(docs.repartition(7), labels))
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select("text", quality_score(F.col("text"), weights).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd) and odd[0].s == odd[1].s
    assert not train_quality(docs, labels.limit(0)).any()


def test_toxicity(spark):
    """The abusive words below are made up for the test or taken from the seed list."""
    rng = random.Random(2)
    rows = [(t, 0) for t in texts(rng, "abcdefgh", 200)]
    rows += [(t, 1) for t in texts(rng, "abcdefgh", 100, ["idiot"]) + texts(rng, "abcdefgh", 100, ["worthless", "zorgons"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows) if i % 2 == 0], "doc_id long, toxic int")
    chain = train_toxicity(docs, labels)
    got = {r.doc_id: r.p for r in docs.select("doc_id", toxicity(F.col("text"), chain).alias("p")).collect()}
    assert np.mean([(got[i].toxic > 0.5) == (y == 1) for i, (_, y) in enumerate(rows) if i % 2]) > 0.95
    assert got[201].insult > 0.5 > got[201].contempt and got[301].contempt > 0.5 > got[301].insult
    form = spark.createDataFrame([("you zorgonites",), ("abc",)], "text string").select(toxicity(F.col("text"), chain).alias("p")).collect()
    assert form[0].p.toxic > form[1].p.toxic
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(toxicity(F.col("text"), chain).alias("p")).collect()
    assert all(0 <= r.p.toxic <= 1 for r in odd)
    assert not train_toxicity(docs, labels.limit(0)).any()


@pytest.mark.parametrize(("job", "parts", "held"), [(document_languages, 3, 1), (document_quality, 5, 0), (document_toxicity, 5, 0)])
def test_held_out_labels_change_nothing(spark, tmp_path, job, parts, held):
    """Made-up documents whose held-out labels are right in one folder and turned round in the other."""
    rng = random.Random(3)
    docs = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(texts(rng, "abcde", 60), texts(rng, "defgh", 60, ["idiot"])) for x in pair)]
    docs += [(200, None, 0), (201, "", 1)]
    results = []
    for turned in (False, True):
        folder = str(tmp_path / str(turned))
        out = {i: zlib.crc32(str(i).encode()) % parts == held for i, _, _ in docs}
        label = {i: y ^ (turned and out[i]) for i, _, y in docs}
        rows = [(i, t, "xy"[label[i]] * 2, "s") for i, t, _ in docs]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
        marks = [(i, 1 - y, y) for i, y in label.items()]
        spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        got = {r.doc_id: r.asDict() for r in job(spark, folder).collect()}
        assert {i: r["held_out"] for i, r in got.items()} == out
        results.append(got)
    assert results[0] == results[1]
    answer = {"xx": 0, "yy": 1}
    found = [answer.get(r["lang_pred"]) if "lang_pred" in r else r["predicted"] for i, r in results[0].items() if out[i] and i < 200]
    truth = [(i % 2) ^ (job is document_quality) for i in results[0] if out[i] and i < 200]
    assert np.mean(np.array(found) == np.array(truth)) > 0.9
