"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicworks.llm.common import documents, stored, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0


def letter_share(text: Column) -> Column:
    """Quality weight of a text: the share of letters among its characters other than white space, at least 0.05."""
    solid = F.regexp_replace(text, r"\s+", "")
    letters = F.length(F.regexp_replace(solid, r"[^\p{L}]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.nullif(F.length(solid), F.lit(0)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Target size per source from ``source, source_size``.

    Sources in code-point order (null last) take the weights in turn and share ``share`` times the total size. A target
    stops at ``max_epochs`` times its source's size, and the excess goes to the others by weight. In the order of that
    limit per unit of weight, the sources that stop come first, so running sums find the final level.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    capped = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    capped = capped.withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    capped = capped.withColumn("level", level)
    # Past the last source that stops, the level no longer rises: its largest value is the final one.
    final = F.max("level").over(everything)
    return capped.withColumn("target", F.least("most", F.greatest(F.lit(0.0), F.col("weight") * final))).select(
        "source", "source_size", "target"
    )


def sized(docs: DataFrame, quality: Column) -> DataFrame:
    """Add what the mixture goes by: ``size`` in words and ``draw``, the exponential key of the row.

    The smaller the key, the earlier the row is drawn; a higher quality tends to make it smaller. The key's hash of
    ``doc_id`` makes reruns agree; ``doc_id`` and size settle ties.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("mixture")), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return docs.withColumn("size", word_count(F.col("text"))).withColumn(
        "draw", F.struct((-F.log(uniform) / quality).alias("key"), F.col("doc_id").alias("id"), F.col("size").alias("words"))
    )


def plan_mixture(
    rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """One row per source: ``source_size``, ``target``, complete ``epochs`` and the ``last`` key of the fractional one.

    ``rows`` has ``source, size, draw``. They are sorted by source and key over the whole cluster. Sums per sorted
    partition tell where each partition begins in its source, and only the partition in which a source's budget ends is
    summed row by row, so a source of any size is spread over many tasks.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("epochs", epochs.cast("long"))
    targets = stored(targets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mixture-targets")

    ordered = rows.select("source", "size", "draw").repartitionByRange("source", "draw").withColumn("part", F.spark_partition_id())
    ordered = stored(ordered, "mixture-order")
    by_part = Window.partitionBy("source").orderBy("part")
    runs = ordered.groupBy("source", "part").agg(F.sum("size").alias("run"), F.max("draw").alias("run_last"))
    runs = runs.select(
        "source",
        "part",
        F.coalesce(F.sum("run").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.lag("run_last").over(by_part).alias("earlier"),
    )
    budgets = targets.select(F.col("source").alias("of"), "budget")
    ends = runs.join(budgets, F.col("source").eqNullSafe(F.col("of"))).where("start < budget")
    ends = ends.groupBy("of").agg(F.max_by(F.struct("part", "start", "earlier", "budget"), "part").alias("end")).select("of", "end.*")
    ends = stored(ends.withColumnRenamed("part", "of_part"), "mixture-ends")

    inside = ordered.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    so_far = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("start") + F.sum("size").over(so_far)
    # The row that crosses the budget is drawn if that brings the total nearer to it.
    drawn = inside.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("budget"))
    last = drawn.groupBy("of").agg(F.max("draw").alias("inner_last")).withColumnRenamed("of", "in")
    ends = ends.join(last, F.col("of").eqNullSafe(F.col("in")), "left").select("of", F.coalesce("inner_last", "earlier").alias("last"))
    plan = targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
    return stored(plan.select(F.col("source").alias("of"), "source_size", "target", "epochs", "last"), "mixture-plan")


def apply_mixture(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times that the mixture takes the row."""
    drawn = F.coalesce(F.col("draw") <= F.col("last"), F.lit(False)).cast("long")
    mixed = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return mixed.withColumn("copies", F.col("epochs") + drawn).drop("of", "epochs", "last")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mixture of all documents takes, and its source's size and target.

    A null text has no words. Null sources form one source, the last in order. Repeated rows count as rows of their
    own; if they are equal they are taken alike.
    """
    docs = documents(spark, tables_dir)
    rows = stored(sized(docs, letter_share(F.col("text"))).select("doc_id", "source", "size", "draw"), "mixture-sizes")
    mixed = apply_mixture(rows, plan_mixture(rows))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
