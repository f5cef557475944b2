"""Running outcome totals and error bursts over the fetch-attempt stream.

Repeated log lines (the same ``attempt_id``) are dropped. By default every id is
remembered, so files may arrive in any order and no row is too late. A stream that runs
for good can bound that state with ``late_tolerance``: ids are then forgotten, and older
rows dropped, once the stream has moved that far past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicworks.functions.classify import classify_response
from civicworks.streaming import runner


def _deduplicated(attempts: DataFrame, late_tolerance: str | None) -> DataFrame:
    timed = runner.event_time(attempts)
    if late_tolerance is None:
        return timed.dropDuplicates(["attempt_id"])
    return timed.withWatermark("ts", late_tolerance).dropDuplicatesWithinWatermark(["attempt_id"])


def lateness(attempts: DataFrame, chunk: int = 10_000) -> str:
    """An interval longer than any attempt's time lies behind the latest time logged before it, in ``attempt_id`` order.

    Each ``chunk`` of ids is summed up by its first and last time, so only these few rows are put in order.
    """
    chunks = runner.event_time(attempts).groupBy(F.floor(F.col("attempt_id") / chunk).alias("chunk")).agg(
        F.unix_seconds(F.min("ts")).alias("first"), F.unix_seconds(F.max("ts")).alias("last"))
    behind = F.max("last").over(Window.orderBy("chunk")) - F.col("first")
    return f"{(chunks.select(behind.alias('s')).agg(F.max('s')).first()[0] or 0) + 2} seconds"


def outcome_counts(attempts: DataFrame, late_tolerance: str | None = None) -> DataFrame:
    """Streaming counts per ``(client_id, outcome)`` of distinct attempts."""
    outcome = classify_response(F.col("key"), F.col("status"), F.col("content_type"), F.col("body"), F.col("error"))
    d = _deduplicated(attempts.select("attempt_id", "ts", "client_id", outcome.alias("outcome")), late_tolerance)
    return d.groupBy("client_id", "outcome").agg(F.count(F.lit(1)).alias("n"))


def run_outcome_progress(attempts: DataFrame, out_dir: str, checkpoint: str,
                         processing_time: str | None = None, late_tolerance: str | None = None):
    """Run the totals; each micro-batch appends the counters it changed to ``out_dir``."""
    counts = outcome_counts(attempts, late_tolerance)
    return runner.run(counts, lambda df, i: runner.write_batch(df, out_dir, i), checkpoint, "update", processing_time)


def outcome_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: ``scope, client_id, outcome, n``; scope ``all`` sums every client."""
    per_client = runner.latest_rows(spark, out_dir, ["client_id", "outcome"])
    overall = per_client.groupBy("outcome").agg(F.sum("n").alias("n")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("client_id"), "outcome", "n")
    clients = per_client.select(F.lit("client").alias("scope"), "client_id", "outcome", "n")
    return overall.unionByName(clients).where("n > 0").select(
        "scope", "client_id", "outcome", F.col("n").cast("bigint").alias("n"))


def exception_windows(attempts: DataFrame, window: str = "30 seconds", slide: str = "10 seconds",
                      late_tolerance: str | None = None) -> DataFrame:
    """Streaming exception counts per sliding window and route (null route: direct attempts)."""
    d = _deduplicated(attempts, late_tolerance).where(F.col("error").isNotNull())
    return d.groupBy(F.window("ts", window, slide).alias("w"), "route_id").agg(F.count(F.lit(1)).alias("n"))


def run_error_bursts(attempts: DataFrame, out_dir: str, checkpoint: str, processing_time: str | None = None,
                     window: str = "30 seconds", slide: str = "10 seconds",
                     late_tolerance: str | None = None):
    """Run the window counts; with a ``late_tolerance``, windows older than it leave the state store."""
    counts = exception_windows(attempts, window, slide, late_tolerance).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "route_id", "n")
    return runner.run(counts, lambda df, i: runner.write_batch(df, out_dir, i), checkpoint, "update", processing_time)


def error_bursts(spark: SparkSession, out_dir: str, more_than: int = 3) -> DataFrame:
    """Windows in which a route had more than ``more_than`` exceptions."""
    latest = runner.latest_rows(spark, out_dir, ["window_start", "route_id"])
    return latest.where(F.col("n") > more_than).select(
        "window_start", "window_end", "route_id", F.col("n").cast("bigint").alias("n_exceptions"))
