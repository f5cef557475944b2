"""Similar contracts against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from civicworks.operators.components import connected
from civicworks.operators.similar import meeting_keys, similar_contracts


def groups_of(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_chains_and_stars(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(7, 7), (300, 299), (300, 299)]
    pairs += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    want = groups_of(pairs, {n for p in pairs for n in p})
    got = connected(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {n: r for n, r in want.items() if n != r}


def test_against_all_pairs(spark):
    rng = random.Random(8)
    common = ["construction", "of", "road", "the", "Ñuñoa", "phase"]
    bases = [common + [f"w{rng.randrange(60)}" for _ in range(rng.randrange(4, 22))] for _ in range(25)]
    rows = [("lone", None), ("blank", " -- "), ("one", "Road"), ("two", "ROAD, road!")]
    for i in range(260):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", "of", f"w{rng.randrange(60)}"])
        rng.shuffle(words)
        rows.append((f"c{i:03d}", rng.choice([" ", ", ", "-"]).join(w.upper() if rng.random() < 0.5 else w for w in words)))
    sets = {i: frozenset(re.findall(r"\w+", (d or "").upper())) for i, d in rows}
    sets = {i: s for i, s in sets.items() if s}
    for least in (0.9, 0.6, 1.0):
        pairs = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]) - 1e-9]
        root, same = groups_of(pairs, sets), Counter(sets.values())
        size = Counter(root.values())
        want = sorted((i, root[i], size[root[i]], same[sets[i]] > 1) for i in sets if size[root[i]] > 1)
        got = similar_contracts(spark.createDataFrame(rows, "contractId string, description string"), least)
        assert sorted(map(tuple, got.collect())) == want
        assert len(want) > 20


def test_sets_that_share_only_common_words_do_not_meet(spark):
    """Every set has the same eight words and two of its own hundred, so each of these is in many sets."""
    common = [f"common{i}" for i in range(8)]
    words = [(f"{i}-{j}", [*common, f"a{i}", f"b{j}"]) for i in range(40) for j in range(40)]
    sets = spark.createDataFrame(words, "one string, words array<string>").selectExpr(
        "xxhash64(one) one", "size(words) size", "transform(slice(reverse(words), 1, 10), w -> xxhash64(w)) hashes")
    keys = meeting_keys(sets, 0.9).where("low = high").groupBy("key").count()
    assert keys.agg({"count": "max"}).first()[0] <= 40
