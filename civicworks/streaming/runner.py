"""Stream sources, the micro-batch runner and the change-log sinks the streaming jobs share.

Every job writes what each micro-batch produced to its own folder ``batch=<id>``
under the job's output folder. A batch that is run again after a failure rewrites
only its own folder, so the output is exactly-once together with the checkpoint.
Readers take the latest row per key over all batch folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicworks.sources.tables import table_path

# Rows of an ordered log that make one micro-batch.
SLICE_ROWS = 50_000_000
# Size of the files that make one micro-batch.
BATCH_BYTES = 1 << 30
# Most partitions that a stream's state is dealt over.
STATE_PARTITIONS = 48


def table_bytes(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Size of a landed table's files that hold rows."""
    files = spark.read.parquet(table_path(tables_dir, name)).select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a landed table as a file stream, files of about ``batch_bytes`` in all per micro-batch.

    Every micro-batch has its own tasks, state and output, however few rows it brings, so small files share one. A table
    stored as one file is read through its folder with a name filter, as one batch.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def feed_in_order(spark: SparkSession, rows: DataFrame, key: str, folder: str, process: Callable[[DataFrame], object],
                  slice_rows: int = SLICE_ROWS) -> None:
    """Stream ``rows`` in ascending order of ``key``: ``process`` gets one slice of about ``slice_rows`` rows after another.

    A landed log may lie in files of any order. Each slice is written to ``folder`` by as many tasks as it takes, and
    ``process`` must run its stream until nothing new is left, so that a slice makes one micro-batch. Rows whose key is
    already in ``folder`` are left out: calling this again with a longer log adds only what is new. A slice that an
    earlier run has written but not processed comes along with the next one.
    """
    rows = rows.dropDuplicates([key])
    try:
        rows = rows.join(spark.read.parquet(folder).select(key), key, "left_anti").select(rows.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    rows = rows.checkpoint()
    n = max(1, -(-rows.count() // slice_rows))
    cuts = rows.select(F.percentile_approx(key, [i / n for i in range(1, n)], 100_000)).first()[0] if n > 1 else []
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = rows if low is None else rows.where(F.col(key) > low)
        part = part if high is None else part.where(F.col(key) <= high)
        part.write.mode("append").parquet(folder)
        process(spark.readStream.schema(rows.schema).parquet(folder))


def event_time(df: DataFrame, col: str = "ts") -> DataFrame:
    """``col`` as a zoned timestamp, the type watermarks and windows need (wall-clock
    values read in the session time zone, UTC for these jobs)."""
    return df.withColumn(col, F.col(col).cast("timestamp"))


def run(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "update", processing_time: str | None = None,
        state_partitions: int | None = STATE_PARTITIONS) -> StreamingQuery:
    """Start ``stream`` with ``handle_batch`` as its sink.

    Without ``processing_time`` the query processes everything available and stops
    (the call waits for it); with it, the query keeps running and emits every
    ``processing_time`` (for example ``"10 seconds"``) and the handle is returned.

    Every task of a stateful step reports on every partition of the state, so these reports grow with the square of the
    shuffle partitions. The stream takes ``state_partitions`` of them at most; None leaves it the session's number.
    """
    writer = (stream.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if processing_time is None else {"processingTime": processing_time}
    conf, name = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    session_partitions = conf.get(name)
    try:  # a stream keeps the settings that it was started with
        if state_partitions is not None:
            conf.set(name, str(min(int(session_partitions), state_partitions)))
        query = writer.trigger(**trigger).start()
    finally:
        conf.set(name, session_partitions)
    if processing_time is None:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``out_dir/batch=<id>`` (replacing a half-written earlier try)."""
    df.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))


def latest_rows(spark: SparkSession, out_dir: str, key: list[str]) -> DataFrame:
    """The latest row per ``key`` over all batch folders of ``out_dir`` (without the ``batch`` column)."""
    log = spark.read.parquet(out_dir)
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch")
