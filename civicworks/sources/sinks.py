"""Sinks: ledgers, Parquet tables, JSON documents and sample layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_ledgers(lines: DataFrame, path: str) -> None:
    """Append ``line`` to the text ledger named by ``ledger`` (one folder per ledger).

    Append mode only adds files, so earlier lines are never rewritten.
    """
    lines.select("ledger", "line").write.mode("append").partitionBy("ledger").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines, keeping null fields so every record has the same keys."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def to_json_text(col) -> F.Column:
    return F.to_json(col, {"ignoreNullFields": "false"})
