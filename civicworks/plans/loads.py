"""Jobs that plan, land and reconcile incremental loads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.operators import history
from civicworks.operators import loads as L
from civicworks.session import work_dir
from civicworks.sources import archives, ledgers, listings, sinks
from civicworks.sources.tables import read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def ledger_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key sets of the loader's text ledgers."""
    return ledgers.ledger_keys(_t(spark, tables_dir, "ledger_lines"))


def done_pages(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Pages already fetched at a page size."""
    return L.done_pages(_t(spark, tables_dir, "ledger_lines"), _t(spark, tables_dir, "listing_pages"), limit)


def pending_pages(spark: SparkSession, tables_dir: str, limit: int = 100, total: int | None = None,
                  start: int = 1, end: int | None = None) -> DataFrame:
    """Pages in the requested range that are still to fetch."""
    return L.pending_pages(spark, _t(spark, tables_dir, "ledger_lines"), _t(spark, tables_dir, "listing_pages"),
                           limit, total, start, end)


def listing_page_load(spark: SparkSession, tables_dir: str, limit: int = 100, out_dir: str | None = None) -> DataFrame:
    """Combine listing pages into one row per listed contract, written as a Parquet table."""
    items = listings.listing_items(_t(spark, tables_dir, "listing_pages"), limit)
    target = out_dir or work_dir(spark, "listings")
    sinks.write_table(listings.flatten_listing(items), target)
    return spark.read.parquet(target)


def listing_lookup(spark: SparkSession, tables_dir: str, contract_id: str | None = None) -> DataFrame:
    """The first listing item of one contract id, as sorted compact JSON."""
    items = listings.listing_items(_t(spark, tables_dir, "listing_pages"))
    keyed = items.withColumn("contractId", F.try_variant_get(F.col("item"), "$.contractId", "string"))
    if contract_id is None:
        target = keyed.orderBy("page", "pos").limit(1).select("contractId").scalar()
    else:
        target = F.lit(contract_id)
    hit = keyed.where(F.col("contractId") == target).orderBy("page", "pos").limit(1)
    return hit.select("page", "pos", "contractId", F.to_json(F.col("item")).alias("item"))


def pending_ids(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Listed contract ids still to load, and those skipped as already loaded."""
    items = listings.listing_items(_t(spark, tables_dir, "listing_pages"), limit)
    listed = items.select(F.try_variant_get(F.col("item"), "$.contractId", "string").alias("contractId"))
    return L.pending_ids(listed, _t(spark, tables_dir, "ledger_lines"))


def load_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Success ledger against landed detail files; the summary is written as a table."""
    report = L.reconcile(_t(spark, tables_dir, "ledger_lines"), _t(spark, tables_dir, "detail_docs"))
    target = out_dir or work_dir(spark, "reconciliation")
    sinks.write_table(report, target)
    return spark.read.parquet(target)


def landed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed detail file with the key from its file name."""
    return L.landed_files(_t(spark, tables_dir, "detail_docs"))


def stored_contract_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract keys already held in the raw store."""
    return _t(spark, tables_dir, "raw_store").select("contract_id").where("contract_id IS NOT NULL").distinct()


def detail_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Documents that cannot be loaded, written to their own sink with the reason."""
    target = out_dir or work_dir(spark, "quarantine")
    sinks.write_table(L.quarantine(_t(spark, tables_dir, "detail_docs")), target)
    return spark.read.parquet(target)


def detail_upsert_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge landed documents into the raw store and write the new store snapshot.

    Invalid documents go to a quarantine sink beside the snapshot; the snapshot is a
    new folder, never the one being read.
    """
    docs = _t(spark, tables_dir, "detail_docs")
    target = out_dir or work_dir(spark, "store")
    sinks.write_table(L.quarantine(docs), os.path.join(target, "quarantine"))
    merged = L.upsert_store(_t(spark, tables_dir, "raw_store"), docs)
    sinks.write_table(merged, os.path.join(target, "snapshot"))
    return spark.read.parquet(os.path.join(target, "snapshot")).select("contract_id", "json", "source", "doc_id")


def contract_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every contract over all loads, written as a table."""
    records = history.contract_records(_t(spark, tables_dir, "raw_store"), _t(spark, tables_dir, "detail_docs"))
    target = out_dir or work_dir(spark, "history")
    # The records are read three times: parse them once.
    sinks.write_table(history.contract_history(records.checkpoint()), target)
    return spark.read.parquet(target)


def load_cycle(spark: SparkSession, pages_dir: str, lines: DataFrame, store: DataFrame, docs: DataFrame,
               out_dir: str | None = None) -> DataFrame:
    """One whole load cycle over a folder of listing page files, the ledger lines, the store and the landed documents.

    Writes six tables below ``out_dir``: the combined ``listings``, the documents in ``quarantine``, the new store as
    ``snapshot``, the ``reconciliation`` of ledger and files, the report ``cycle``, which is returned, and the ids ``to_fetch``.
    The next cycle takes ``snapshot`` as its store; with nothing new to load it changes nothing.
    """
    target = out_dir or work_dir(spark, "load_cycle")
    folder = lambda name: os.path.join(target, name)
    sinks.write_table(listings.flatten_listing(listings.listing_items(listings.read_page_files(spark, pages_dir))), folder("listings"))
    sinks.write_table(L.quarantine(docs), folder("quarantine"))
    sinks.write_table(L.upsert_store(store, docs), folder("snapshot"))
    sinks.write_table(L.reconcile(lines, docs), folder("reconciliation"))
    listed, snapshot = (spark.read.parquet(folder(name)) for name in ("listings", "snapshot"))
    sinks.write_table(L.load_report(listed, lines, store, snapshot), folder("cycle"))
    report = spark.read.parquet(folder("cycle"))
    sinks.write_table(report.where("next_step <> 'none'").select("contract_id", "next_step"), folder("to_fetch"))
    return report


def _archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_members(archives.join_pieces(_t(spark, tables_dir, "archives")))


def archive_document_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in the archives, in the shape of landed detail files."""
    return archives.as_detail_docs(archives.documents_of(_archive_members(spark, tables_dir)))


def archive_verification(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the archives hold every landed document unchanged, so that landed files can be removed without loss.

    Writes the report and, beside it, the ``damaged`` archives with the reason and the archived files that are ``not_landed``.
    """
    target = out_dir or work_dir(spark, "archive_verification")
    members, docs = _archive_members(spark, tables_dir).checkpoint(), _t(spark, tables_dir, "detail_docs")
    sinks.write_table(members.where("damage IS NOT NULL").select("archive", "damage"), os.path.join(target, "damaged"))
    unknown = members.where("member IS NOT NULL").join(docs.select(F.col("path").alias("member")), "member", "left_anti")
    sinks.write_table(unknown.select("archive", "member"), os.path.join(target, "not_landed"))
    sinks.write_table(L.verify_archives(members, docs), os.path.join(target, "report"))
    return spark.read.parquet(os.path.join(target, "report"))
