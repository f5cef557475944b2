"""Line removal against a plain comparison of every line with all earlier ones."""

from __future__ import annotations

import random

import pytest

from civicworks.llm.lines import MIN_EDITED_CHARS, drop_repeated_lines, likely_rows, rows_with_keys


def apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("min_chars", [MIN_EDITED_CHARS, 0])
def test_against_all_earlier_lines(spark, min_chars):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdé ", k=rng.randrange(20, 45))).strip() for _ in range(25)] + ["short", "shirt", "ab", "a", "", " \t"]
    rows = []
    for i in range(70):
        lines = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randrange(2)] = rng.choice(["", "x", "y"])
            lines.append("".join(line) + rng.choice(["", " "]))
        rows.append((i * 5, "\n".join(lines), "clash"))
    rows += [(1000, None, ""), (1001, "", ""), rows[3]]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string"), min_chars=min_chars).collect()
    assert len(got) == len(rows)
    earlier, want = [], {1000: None}
    for i, text, _ in sorted({r for r in rows if r[1] is not None}):
        kept = []
        for line in text.split("\n"):
            plain = line.strip(" \t")
            near = [e for e in earlier if e == plain or min(len(e), len(plain)) >= min_chars and apart(e, plain) <= 2]
            if not plain or not near:
                kept.append(line)
            if plain:
                earlier.append(plain)
        want[i] = "\n".join(kept)
    for r in got:
        assert r.text == want[r.doc_id]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_many_lines(spark):
    lines = [f"line number {i} of a very long text" if i % 3 else "again" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "again\nnew")], "doc_id long, text string")
    one, two = sorted(drop_repeated_lines(docs, max_edits=0).collect())
    assert one.text.split("\n") == ["again", *(x for x in lines if x != "again")]
    assert (one.n_lines, one.n_removed, two.text, two.n_removed) == (100_000, 33_333, "new", 1)


def test_more_keys_than_are_sent_to_every_executor(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id % 5000) key", "repeat('x', 100) line")
    keys = spark.range(0, 5000, 10).selectExpr("xxhash64(id) key")
    some = rows_with_keys(rows, keys, broadcast_rows=100)
    assert sorted(r.id for r in some.collect()) == [i for i in range(20_000) if i % 10 == 0]
    # Rows that have none of the keys are left out before any row is moved.
    few = likely_rows(rows, keys, 100)
    assert 2_000 <= few.count() < 4_000
