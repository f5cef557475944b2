"""Clustering against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random

from civicworks.llm.clustering import cluster, vector_clusters


def plain(rows, size, k, rounds):
    points = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    draw = lambda p: (p[0] is None, hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1])
    centroids = [p for _, p in sorted(points, key=draw)[:k]]
    near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(near(p)[1], []).append(p)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    return sorted(((i, near(p)[1], near(p)[0]) for i, p in points), key=repr), centroids


def test_against_plain_version(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 4, 0.6) for _ in range(5)]) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(150)] + [rows[3], (None, rows[9][1])]  # many equal vectors, a repeated row
    rows += [(600, None), (601, []), (602, [1.0] * 4), (603, [1.0, None, 1.0, 1.0, 1.0]), (604, [math.nan] + [1.0] * 4)]
    rows += [(605, [math.inf] + [1.0] * 4), (606, [-1e6, 1e6, 0.0, -0.0, 1e-9])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    for k in (1, 7):
        found, centroids = cluster(table, size=5, k=k, rounds=3)
        want, want_centroids = plain(rows, 5, k, 3)
        assert centroids == want_centroids
        assert sorted(map(tuple, found.collect()), key=repr) == want


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.7, 0.1])], "vec_id long, embedding array<float>")
    found, centroids = cluster(table, size=2)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    assert cluster(table.limit(0), size=2)[0].count() == 0


def test_embeddings_table(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    want, centroids = plain(rows, 64, 16, 3)
    got = vector_clusters(spark, odd).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=repr) == want
    for r in got:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)
