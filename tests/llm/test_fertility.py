"""Counts of the quality rules against plain counting, and bands on made-up texts."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from civicworks.llm.fertility import judge, measure


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_counts(spark, model):
    rng = random.Random(0)
    texts = [None, "", " \n ", "a", "a b c", "a a a a", "a b c a b c", "x\n\nx\n x\nx", "é|# <>\xa0\x1cb\x85c", "😀".encode("utf-16", "surrogatepass").decode("utf-16")]
    texts += [" ".join(rng.choices(["a", "b", "c", "dd", "\n"], k=rng.randrange(60))) for _ in range(80)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in df.select("text", measure(F.col("text"), model).alias("m")).collect():
        assert tuple(r.m)[:5] == plain_counts(r.text), r.text


def test_bands_per_language(spark, model):
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 8))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=200)), "en" if i % 3 else None) for i in range(300)]
    noise = ["".join(rng.choices("0123456789abcdef#%", k=20)) for _ in range(120)]
    rows += [(900, " ".join(noise), "en"), (901, " ".join(["\U00010348\U00010349"] * 3 + words[:100]), "en"), (902, "too short", "en"), (903, "same words again " * 40, None), (904, None, "xx")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in judge(df.select("doc_id", "lang", measure(F.col("text"), model).alias("m")).select("doc_id", "lang", "m.*")).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].kept for i in range(300)) >= 295
    assert not any(got[i].kept for i in range(900, 905))
    assert [got[i].base_failed for i in range(900, 905)] == [False, False, True, True, True]
    assert judge(spark.createDataFrame([], "doc_id long, lang string, n_words long, n_repeat_words long, chars_per_token double, fallback_share double, token_entropy double")).count() == 0
