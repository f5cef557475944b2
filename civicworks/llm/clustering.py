"""Clustering integer vectors around centroids with Spark's own expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm.common import stored

#: One component of an embedding becomes this many steps per unit.
STEPS = 64


def whole_vectors(vectors: DataFrame, size: int, steps: int = STEPS) -> DataFrame:
    """``vec_id`` and ``point``, the vector in whole steps, rounded down.

    Vectors of another size and vectors with a null, NaN or infinite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size("embedding") == size) & finite)
    return kept.select("vec_id", F.transform(x, lambda v: F.floor(v * steps)).alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int = 1) -> list[list[int]]:
    """``k`` points chosen by a hash of their ids, so that reruns agree; all points if there are fewer."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.point for r in points.orderBy(draw.asc_nulls_last(), "point").limit(k).select("point").collect()]


def nearest(point: Column, centroids: list[list[int]]) -> Column:
    """``distance``, squared, and number ``cluster`` of the nearest centroid; the smaller number wins a tie."""

    def apart(centre: Column) -> Column:
        squares = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(
        F.array(
            *[
                F.struct(apart(F.lit(c).cast("array<bigint>")).alias("distance"), F.lit(i).alias("cluster"))
                for i, c in enumerate(centroids)
            ]
        )
    )


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's new place: the mean of its points, rounded down; a centroid without points stays.

    Only one row of column sums per centroid reaches the driver.
    """
    sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    near = points.select("point", nearest(F.col("point"), centroids)["cluster"].alias("cluster"))
    rows = {r.cluster: r for r in near.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect()}
    return [[total // rows[i].n for total in rows[i][2:]] if i in rows else c for i, c in enumerate(centroids)]


def cluster(vectors: DataFrame, size: int, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to ``k`` centroids that have moved ``rounds`` times, and return the centroids too.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns ``vec_id, cluster, distance`` for every vector
    of ``size`` finite components, repeated rows and null ids included. Fewer vectors than ``k`` make fewer clusters, and
    an empty table gives an empty result. All arithmetic is on whole numbers: components up to 10**8 in size are safe, and
    beyond what a long can hold Spark raises an overflow error.
    """
    points = stored(whole_vectors(vectors, size), "cluster-points")
    centroids = first_centroids(points, k, seed)
    if not centroids:
        return points.selectExpr("vec_id", "0 cluster", "0L distance"), []
    for _ in range(rounds):
        centroids = moved(points, centroids)
    near = points.select("vec_id", nearest(F.col("point"), centroids).alias("near"))
    return near.select("vec_id", "near.cluster", "near.distance"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with how tight its cluster and the whole clustering are."""
    found, centroids = cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), size=64)
    found = stored(found, "clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digests)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
