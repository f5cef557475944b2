"""Streaming jobs over the landed tables: each runs its stream until the input is
consumed and returns the final state. Checkpoints and outputs live in a fresh
folder under the session's shared checkpoint folder unless ``out_dir`` is given;
running again with the same ``out_dir`` resumes from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civicworks.session import work_dir
from civicworks.sources.tables import read_table
from civicworks.streaming import source_health, ingest, progress
from civicworks.streaming.runner import BATCH_BYTES, SLICE_ROWS, feed_in_order, table_bytes, table_stream


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    target = out_dir or work_dir(spark, job)
    return os.path.join(target, "out"), os.path.join(target, "checkpoint")


def stream_outcome_progress(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running outcome totals of the attempt stream, overall and per client profile."""
    out, ck = _dirs(spark, "stream_outcome_progress", out_dir)
    progress.run_outcome_progress(table_stream(spark, tables_dir, "fetch_attempts"), out, ck)
    return progress.outcome_totals(spark, out)


def stream_error_bursts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routes with more than three exceptions in a sliding 30-second window.

    The log is streamed in ``attempt_id`` order. Its watermark waits as long as the log's latest row needs, so no row is
    dropped and windows that are over leave the state.
    """
    target = out_dir or work_dir(spark, "stream_error_bursts")
    out, checkpoint = os.path.join(target, "out"), os.path.join(target, "checkpoint")
    log = read_table(spark, tables_dir, "fetch_attempts").select("attempt_id", "ts", "route_id", "error")
    delay = progress.lateness(log)
    feed_in_order(spark, log, "attempt_id", os.path.join(target, "log"),
                  lambda stream: progress.run_error_bursts(stream, out, checkpoint, late_tolerance=delay), SLICE_ROWS)
    return progress.error_bursts(spark, out)


def _stream_health(spark: SparkSession, tables_dir: str, out_dir: str | None, by: str, policy: dict) -> DataFrame:
    """Health per source after the whole attempt log, streamed in ``attempt_id`` order whatever order its files have."""
    target = out_dir or work_dir(spark, f"stream_health_{by}")
    out, checkpoint = os.path.join(target, "out"), os.path.join(target, "checkpoint")
    log = source_health.outcomes(read_table(spark, tables_dir, "fetch_attempts"), by)
    feed_in_order(spark, log, "attempt_id", os.path.join(target, "log"),
                  lambda stream: source_health.run_health(stream, out, checkpoint, by, policy), SLICE_ROWS)
    return source_health.health(spark, out, by)


def stream_client_health(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Client profile health kept as keyed state over the attempt stream."""
    return _stream_health(spark, tables_dir, out_dir, "client_id", source_health.CLIENT_POLICY)


def stream_detail_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resumable load of landed detail documents into the raw store; the final snapshot.

    A batch may write the whole store anew. It takes as many bytes of documents as the store has, or more, so what is
    written grows with the documents and not with their number of files.
    """
    target = out_dir or work_dir(spark, "stream_detail_ingest")
    store = read_table(spark, tables_dir, "raw_store")
    docs = table_stream(spark, tables_dir, "detail_docs", max(BATCH_BYTES, table_bytes(spark, tables_dir, "raw_store")))
    ingest.run_detail_ingest(docs, store, os.path.join(target, "out"), os.path.join(target, "checkpoint"))
    return ingest.current_store(spark, os.path.join(target, "out"), store)


def stream_route_health(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relay-route health kept as keyed state over the attempt stream."""
    return _stream_health(spark, tables_dir, out_dir, "route_id", source_health.ROUTE_POLICY)
