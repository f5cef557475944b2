"""Jobs over the fetch-attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicworks.operators import attempts as A
from civicworks.session import work_dir
from civicworks.sources import sinks
from civicworks.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts")


def response_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome label of every distinct attempt."""
    return A.response_classification(_log(spark, tables_dir))


def error_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason, subject and flags of every exception."""
    return A.error_classification(_log(spark, tables_dir))


def final_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One final result per fetched key."""
    return A.final_outcomes(_log(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and rates per loader run."""
    return A.run_summary(_log(spark, tables_dir))


def outcomes_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counters per client profile."""
    return A.outcomes_by(_log(spark, tables_dir), "client_id")


def outcomes_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counters per relay route."""
    return A.outcomes_by(_log(spark, tables_dir), "route_id")


def client_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final health of each client profile."""
    return A.client_health(_log(spark, tables_dir))


def route_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final health of each relay route."""
    return A.route_health(_log(spark, tables_dir))


def recent_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route exceptions in the 30 seconds up to each routed attempt."""
    return A.recent_errors(_log(spark, tables_dir))


def throttle_latch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct-fetch throttling state after each attempt."""
    return A.throttle_latch(_log(spark, tables_dir))


def ledger_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each key's final outcome to its ledger and return the appended lines."""
    lines = A.ledger_lines_for(A.final_outcomes(_log(spark, tables_dir)))
    target = out_dir or work_dir(spark, "ledgers")
    sinks.append_ledgers(lines, target)
    return lines
