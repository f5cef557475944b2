"""Text ledgers of the loader: one key per line, with repeats, blanks and stray white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_LEDGERS = ("done_pages.txt", "failed_pages.txt")


def canonical_integer(text: Column) -> Column:
    """Canonical text of a plain optionally signed integer ('007' -> '7', '+5' -> '5'); null otherwise."""
    ok = F.coalesce(text.rlike(r"^[+-]?[0-9]+$"), F.lit(False))
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_extract(text, r"^[+-]?0*([0-9]+)$", 1)
    signed = F.when((sign == "-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(ok, signed)


def ledger_keys(lines: DataFrame) -> DataFrame:
    """``(ledger, key)``: stripped non-blank lines, repeats merged; page ledgers keep integers only."""
    s = F.btrim("line", F.lit(" \t\r\n"))
    key = F.when(F.col("ledger").isin(*PAGE_LEDGERS), canonical_integer(s)).otherwise(s)
    return lines.select("ledger", key.alias("key")).where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()


def keys_of(lines: DataFrame, ledger: str) -> DataFrame:
    """Distinct keys of one ledger as a single ``key`` column."""
    return ledger_keys(lines.where(F.col("ledger") == ledger)).select("key")


def ledger_pages(lines: DataFrame, ledger: str = "done_pages.txt") -> DataFrame:
    """Pages of a page ledger as ``page`` bigint."""
    return keys_of(lines, ledger).select(F.col("key").try_cast("bigint").alias("page")).where("page IS NOT NULL")
