"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from civicworks.llm.phrases import collocations, document_phrases, frequent_prefixes


def plain(rows, min_count, max_words, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                inside |= {p[i : i + size] for i in range(len(p) - size + 1) if a >= f[p[i : i + size]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                n = totals[lang]
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("crowded", [3, 40, 10**6])
def test_against_plain_counting(spark, crowded):
    rng = random.Random(crowded)
    words = ["the", "The", "of", "a", "Élan", "élan", "x\x1cy", "日本", "new", "york", "\x85", "c&d"]
    rows = []
    for i in range(160):
        parts = [rng.choices(words, k=rng.randrange(9), weights=range(12, 0, -1)) + ["new", "york"] * rng.randrange(2) for _ in range(6)]
        text = "".join(rng.choice([" ", "\t ", "  "]).join(p) + rng.choice([". ", ",", "\n", "\x0b", ";;", " "]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "en", "fr", None, ""])))
    rows += [(None, "en"), ("", "en"), ("the the the the the the the " * 300, "en"), ("of a new york " * 200, "de")] + rows[:9]
    table = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows], "text string, lang string, phrase string, n int")
    for min_count, max_words, top in ((6, 5, 40), (2, 3, 1000)):
        got = collocations(table.repartition(6), min_count, max_words, top, crowded)
        assert sorted(map(tuple, got.collect())) == plain(rows, min_count, max_words, top)


def test_parts_of_the_sort():
    rng = np.random.default_rng(2)
    ids = rng.integers(1, 5, (4000, 4))
    ids[np.arange(4) >= rng.integers(1, 5, 4000)[:, None]] = 0
    n, since = rng.integers(1, 4, 4000), np.ones(4000, int)
    want = Counter()
    for row, times in zip(ids.tolist(), n.tolist()):
        for size in range(2, 5):
            if row[size - 1]:
                want[tuple(row[:size])] += times
    got = {tuple(ids[at, :size].tolist()): count for at, size, count in frequent_prefixes(ids, since, n, 50)}
    assert got == {p: c for p, c in want.items() if c >= 50}


def test_documents(spark, odd):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, document_phrases(spark, odd).collect())) == plain(rows, 100, 5, 2000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
