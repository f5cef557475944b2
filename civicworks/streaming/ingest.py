"""Resumable streaming load of landed detail documents into the key-value store.

Each micro-batch validates its documents, sets the invalid ones apart in
``quarantine/batch=<id>``, and merges the valid ones into the current store, writing
new versions ``store/v=<id>/bucket=<b>`` of the hash buckets it touches; a version
being read is never overwritten. Last of all the batch writes ``manifest/batch=<id>``, the
version that each bucket now has, so readers open only these. Stored rows that came from documents keep their ``landed_at``,
so a document arriving after a newer one for its contract never replaces it, and a
batch run again after a restart rebuilds the same snapshot from the same input.
"""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicworks.sources.documents import document_status
from civicworks.streaming import runner

STORE_COLUMNS = ["contract_id", "json", "source", "doc_id"]
DEFAULT_BUCKETS = 64
#: Versions that the store's buckets may be spread over.
MAX_VERSIONS = 16


def bucket_of(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def initial_store(store: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Snapshot form of a key-value store: stored rows rank below any valid document."""
    return store.where(F.col("contract_id").isNotNull()).select(
        "contract_id", "json", F.lit("store").alias("source"), F.lit(None).cast("bigint").alias("doc_id"),
        F.lit(None).cast("timestamp").alias("landed_at"), bucket_of(F.col("contract_id"), n_buckets).alias("bucket"))


def merge_documents(snapshot: DataFrame, valid_docs: DataFrame) -> DataFrame:
    """Latest version per contract: documents beat stored rows; among documents the
    latest ``landed_at`` wins, ties to the larger ``doc_id``. One shuffle on the key."""
    incoming = valid_docs.select("contract_id", F.col("body").alias("json"), F.lit("incoming").alias("source"),
                                 "doc_id", F.col("landed_at").cast("timestamp").alias("landed_at"), "bucket")
    both = snapshot.select("contract_id", "json", "source", "doc_id", "landed_at", "bucket").unionByName(incoming)
    w = Window.partitionBy("contract_id").orderBy(
        F.col("doc_id").isNotNull().desc(), F.col("landed_at").desc_nulls_last(), F.col("doc_id").desc_nulls_last())
    return both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def bucket_versions(spark: SparkSession, out_dir: str, before: int | None = None) -> dict[int, int]:
    """The version of each bucket that any batch (any before batch ``before``) has written."""
    folder = os.path.join(out_dir, "manifest")
    try:
        files = spark.read.schema("bucket int, v long").parquet(folder).inputFiles()
    except AnalysisException:
        return {}
    batches = {int(re.search(r"/batch=(\d+)/", f)[1]) for f in files}
    batches = {i for i in batches if before is None or i < before}
    if not batches:
        return {}
    return {r.bucket: r.v for r in spark.read.parquet(os.path.join(folder, f"batch={max(batches)}")).collect()}


def _write_manifest(spark: SparkSession, out_dir: str, batch_id: int, versions: dict[int, int]) -> None:
    rows = spark.createDataFrame(sorted(versions.items()), "bucket int, v long").coalesce(1)
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "manifest", f"batch={batch_id}"))


def _scattered(versions: dict[int, int], most: int) -> list[int]:
    """Buckets to write anew so that the others lie in at most ``most`` versions; versions with few buckets go first."""
    sizes = Counter(versions.values())
    surplus = sorted(sizes, key=lambda v: (sizes[v], v))[: max(0, len(sizes) - most)]
    return [b for b, v in versions.items() if v in surplus]


def _current(spark: SparkSession, out_dir: str, initial: DataFrame, versions: dict[int, int], only: list[int] | None = None) -> DataFrame:
    """The store with its buckets at the given versions and all others as in the initial store; ``only`` picks buckets."""
    rest = initial.where(~F.col("bucket").isin(list(versions)))
    rest = rest if only is None else rest.where(F.col("bucket").isin(only))
    store_dir = os.path.join(out_dir, "store")
    paths = [os.path.join(store_dir, f"v={v}", f"bucket={b}") for b, v in versions.items() if only is None or b in only]
    if not paths:
        return rest
    written = spark.read.option("basePath", store_dir).parquet(*paths)
    return written.select(*rest.columns).unionByName(rest)


def run_detail_ingest(docs: DataFrame, store: DataFrame, out_dir: str, checkpoint: str,
                      processing_time: str | None = None, n_buckets: int = DEFAULT_BUCKETS,
                      max_versions: int = MAX_VERSIONS):
    """Run the load; ``store`` is the key-value store before the first batch.

    The store is kept in ``n_buckets`` hash buckets of ``contract_id``; a batch writes
    a new version ``store/v=<id>/bucket=<b>`` of only the buckets its documents fall
    in, so a batch rewrites a share of the store that grows with the batch, not with
    the store. When the buckets would lie in more than ``max_versions`` versions, the batch
    also writes those anew that lie scattered. Versions that no bucket needs any more stay
    on disk; a stop at any point leaves the last manifest and all that it names.
    """
    spark = docs.sparkSession
    quarantine_dir = os.path.join(out_dir, "quarantine")
    initial = initial_store(store, n_buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = document_status(batch).select("doc_id", "path", "landed_at", "body", "reason", "contract_id")
        checked = checked.persist()
        checked.where(F.col("reason").isNotNull()).select("doc_id", "path", "reason", "body").write.mode(
            "overwrite").parquet(os.path.join(quarantine_dir, f"batch={batch_id}"))
        valid = checked.where(F.col("reason").isNull()).withColumn("bucket", bucket_of(F.col("contract_id"), n_buckets))
        # At most n_buckets small integers reach the driver.
        touched = [r["bucket"] for r in valid.select("bucket").distinct().collect()]
        versions = bucket_versions(spark, out_dir, before=batch_id)
        if touched:
            rewritten = touched + _scattered({b: v for b, v in versions.items() if b not in touched}, max_versions - 1)
            merged = merge_documents(_current(spark, out_dir, initial, versions, rewritten), valid)
            merged.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(out_dir, "store", f"v={batch_id}"))
            versions |= dict.fromkeys(rewritten, batch_id)
        _write_manifest(spark, out_dir, batch_id, versions)
        checked.unpersist()

    return runner.run(docs, handle, checkpoint, "append", processing_time, state_partitions=None)


def current_store(spark: SparkSession, out_dir: str, store: DataFrame | None = None,
                  n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The store after every batch so far (``store`` is the store before the first one)."""
    if store is None:
        store = spark.createDataFrame([], "contract_id string, json string, seq bigint")
    return _current(spark, out_dir, initial_store(store, n_buckets), bucket_versions(spark, out_dir)).select(*STORE_COLUMNS)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every document set apart so far, with the batch that saw it."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))
