"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from civicworks.llm.simhash import link, near_duplicates


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, max_bits):
    root = {f: f for f in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in fps:
        for b in fps:
            if (a ^ b).bit_count() <= max_bits:
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {f: find(f) for f in fps}


def test_documents_against_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choice(vocabulary) for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "É x y", "a b c d", "a b c d e"]
    for k in range(60):
        words = list(base)
        for _ in range(k % 4):
            words[rng.randrange(400)] = "new"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(50)) for _ in range(60)]
    rows = [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)] + [(1, None, "clash")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    assert len(got) == len(rows)
    fp = {i: plain_fingerprint(t) for i, t, _ in rows}
    group = plain_groups(sorted(set(fp.values())), 4)
    first = {}
    for i in sorted(fp):
        first.setdefault(group[fp[i]], i)
    for r in got:
        assert r.fingerprint == f"{fp[r.doc_id]:016x}"
        assert r.component_id == first[group[fp[r.doc_id]]]


@pytest.mark.parametrize("max_bits", [1, 4])
def test_dense_balls_and_chains(spark, max_bits):
    rng = random.Random(max_bits)
    fps = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(120):
            x = centre
            for _ in range(rng.randrange(7)):
                x ^= 1 << rng.randrange(24)
            fps.add(x)
    x = rng.getrandbits(64)
    for step in range(12):
        x ^= ((1 << max_bits) - 1) << (5 * step)
        fps.add(x)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links = link(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits).collect()
    root = {f: f for f in signed} | {r.node: r.root for r in links}
    want = plain_groups(sorted(fps), max_bits)
    pairs = {(want[f], root[s]) for f, s in zip(fps, signed)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_grouping_builds_no_table_in_the_driver(spark, capsys):
    rows = spark.range(30).selectExpr("id doc_id", "concat('some words ', id % 3) text")
    near_duplicates(rows).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
