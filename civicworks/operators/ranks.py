"""Exact ranks and medians within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct values per group with ``n`` rows each, ``below`` smaller ones, the group's ``total`` and its exact ``median``.

    ``keys`` and ``value`` must not be null. A group may hold most of the rows: the distinct values are dealt to tasks by
    ranges, counted within each range, and only the counts per range are summed over a whole group.
    """
    counted = rows.groupBy(*keys, value).agg(F.count("*").alias("n"))
    # The ranges come from a sample, so they must not be drawn again when a task is repeated.
    dealt = counted.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part", *keys).agg(F.sum("n").alias("of_part"))
    parts = parts.withColumn("before", F.coalesce(F.sum("of_part").over(earlier), F.lit(0))).withColumn(
        "total", F.sum("of_part").over(Window.partitionBy(*keys))).drop("of_part")
    within = Window.partitionBy("part", *keys).orderBy(value)
    placed = dealt.withColumn("upto", F.sum("n").over(within)).join(parts, ["part", *keys])
    placed = placed.withColumn("below", F.col("before") + F.col("upto") - F.col("n"))

    def at(place):
        return F.max(F.when((F.col("below") < place) & (place <= F.col("below") + F.col("n")), F.col(value)))

    middle = (at(F.floor((F.col("total") + 1) / 2)) + at(F.floor(F.col("total") / 2) + 1)) / 2
    medians = placed.groupBy(*keys).agg(middle.alias("median"))
    return placed.join(medians, keys).select(*keys, value, "n", "below", "total", "median")
