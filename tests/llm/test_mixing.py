"""Source mixing against plainly computed targets and sums."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civicworks.llm.mixing import apply_mixture, letter_share, plan_mixture, sized


def plain_targets(sizes):
    """Share by weight, stop at twice the size, share the excess again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def mix(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, budget string")
    df = sized(df, letter_share(F.col("text")))
    return apply_mixture(df, plan_mixture(df)).collect()


def test_targets_and_totals(spark):
    rng = random.Random(1)
    rows = [(i, "word " * rng.randrange(1, 30), rng.choice(["a", "a", "a", "é", "B", None]), "x") for i in range(3000)]
    rows += [(5000, None, "a", "x"), (5001, "", "empty", "x"), (5002, " \t", None, "x"), (None, "no id", "B", "x"), rows[0], rows[0]]
    got = mix(spark, rows)
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    want = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    for source, total in taken.items():
        assert abs(total - want[source]) <= 60
    again = mix(spark, rows[::-1])
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_better_documents_are_drawn_more_often(spark):
    rows = [(i, "ab cd" if i % 2 else "12 34", "b", "x") for i in range(4000)] + [(9000 + i, "w " * 40, "a", "x") for i in range(400)]
    got = [r for r in mix(spark, rows) if r.source == "b"]
    good, poor = (sum(r.copies for r in got if r.doc_id % 2 == k) for k in (1, 0))
    assert good > 1.15 * poor


def test_empty_table(spark):
    assert mix(spark, []) == []
