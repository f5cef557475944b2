"""Fingerprints against the true share of common shingles, and edited texts against plain slicing."""

from __future__ import annotations

import hashlib
import random

from civicworks.llm.minhash import fingerprint_edits, likeness, with_fingerprint, with_next


def jaccard(a, b):
    def shingles(t):
        w = t.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    return len(shingles(a) & shingles(b)) / max(1, len(shingles(a) | shingles(b)))


def test_likeness_is_near_the_truth(spark):
    rng = random.Random(0)
    rows = []
    for i in range(240):
        n = rng.choice([1, 4, 8, 20, 60, 300, 2000])
        words = [str(rng.randrange(10**6)) for _ in range(n)]
        cut = rng.randrange(n + 1)
        rows.append((i, " ".join(words), "\n".join(words[:cut] + [str(rng.randrange(10**6)) for _ in range(n - cut)]), "clash"))
    rows += [(900, None, "", ""), (901, "", " \t", ""), (902, "same text", "same  text", ""), (903, "a", None, "")]
    df = spark.createDataFrame(rows, "doc_id long, one string, other string, text string")
    df = with_fingerprint(with_fingerprint(df, "one", "a"), "other", "b")
    errors = []
    for r in df.withColumn("near", likeness("a", "b")).collect():
        assert len(r.a) == len(r.b) == 256 and 0 <= r.near <= 1
        if r.doc_id < 900:
            errors.append(r.near - jaccard(r.one, r.other))
        elif r.doc_id < 903:
            assert r.a == r.b and r.near == 1
    assert max(map(abs, errors)) < 0.3
    assert abs(sum(errors) / len(errors)) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.06


def test_next_row(spark):
    ids = [5, 1, 9, 7, 3, 1000, 10**12]
    got = with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, x string"), ["x"]).collect()
    order = sorted(ids)
    assert {r.doc_id: int(r.next.x) for r in got} == dict(zip(order, order[1:] + order[:1]))
    assert with_next(spark.createDataFrame([], "doc_id long, x string"), ["x"]).count() == 0
    odd = with_next(spark.createDataFrame([(None, "n"), (2, "a"), (2, None)], "doc_id long, x string"), ["x"]).collect()
    assert len(odd) == 3


def test_edited_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = {i * 7: "".join(rng.choices("ab é\n😀", k=rng.randrange(40))) for i in range(60)} | {1: None, 10**9: "é"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    order = sorted(texts)
    following = dict(zip(order, order[1:] + order[:1]))
    got = fingerprint_edits(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    for r in got:
        text, after = texts[r.doc_id] or "", texts[following[r.doc_id]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
