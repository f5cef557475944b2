"""Counts, shares and ranked cuts over grouped rows.

Shares are always taken over the full group *before* a top-k cut. A grand total is
a scalar subquery (partial sums on every partition, one number back), never a
window without partitions, so no stage funnels the rows into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def share(n: Column, total: Column) -> Column:
    """``100 * n / greatest(total, 1)`` as an unrounded double."""
    return (n.cast("double") * F.lit(100.0)) / F.greatest(total, F.lit(1)).cast("double")


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per distinct key combination as ``n`` (partial aggregation on the map side)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def with_total_share(counts: DataFrame) -> DataFrame:
    """Adds ``pct``: each row's share of the grand total of ``n``."""
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("pct", share(F.col("n"), F.coalesce(total, F.lit(0))))


def with_group_share(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds ``pct``: each row's share of its group's total (a window per group)."""
    w = Window.partitionBy(*_cols(by))
    return counts.withColumn("pct", share(F.col("n"), F.sum("n").over(w)))


def top_k_per_group(counts: DataFrame, by: Sequence[str], key: str, k: int) -> DataFrame:
    """The k largest rows per group by ``n`` desc then ``key`` asc, with ``rank`` and ``n_keys``."""
    order = Window.partitionBy(*_cols(by)).orderBy(F.col("n").desc(), F.col(key).asc())
    whole = Window.partitionBy(*_cols(by))
    ranked = counts.withColumn("rank", F.row_number().over(order)).withColumn(
        "n_keys", F.count(F.lit(1)).over(whole)
    )
    return ranked.where(F.col("rank") <= k)


def top_k(counts: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows under ``order`` with a 1-based ``rank`` (a bounded sort, then k rows)."""
    head = counts.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def first_per_group(counts: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single leading row of each group under ``order``."""
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
