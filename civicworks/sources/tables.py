"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("detail_docs", "listing_pages", "raw_store", "fetch_attempts", "ledger_lines", "gazetteer")

# Tables whose rows carry whole response texts: parsing them is the heavy part of a job.
TEXT_TABLES = ("detail_docs", "listing_pages", "raw_store", "fetch_attempts")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan.

    A Parquet row group is read by one task, so a table landed as a few large files
    would be parsed by a few cores. For the text tables (or with ``spread=True``) a
    scan with fewer partitions than the session's parallelism is spread round-robin
    before any parsing; a scan over many files is left as it is.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if spread if spread is not None else name in TEXT_TABLES:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df
