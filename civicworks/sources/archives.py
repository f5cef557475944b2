"""Contract documents read straight out of tar archives (plain, gzip, bzip2 or xz).

Each archive is opened in memory by the task that reads it and expanded to one row per
regular member; nothing is unpacked to disk. A tar file cannot be split, so parallelism
comes from the number of archives (one binary value holds at most 2 GB): land many
archives rather than one large one, and the members are spread over the cluster after
expansion. An archive that cannot be read to its end gives one row with the reason and
none of its members.
"""

from __future__ import annotations

import io
import sys
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The member reader ships to Python workers by value; executors need only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive string, member string, member_index bigint, landed_at timestamp, content binary, damage string"
#: Bytes of members that leave a task at a time.
BATCH_BYTES = 16 << 20


def _damage(content: bytes) -> str | None:
    """Why an archive cannot be read to its end, or null if it can."""
    try:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tar:
            for info in tar:
                if info.isfile():
                    tar.extractfile(info).read()
            tar.fileobj.seek(tar.offset)
            end = tar.fileobj.read(tarfile.BLOCKSIZE)
            while tar.fileobj.read(1 << 20):
                pass
        return None if end == bytes(tarfile.BLOCKSIZE) else "no end marker after the last member"
    except Exception as error:  # each compression has its own errors
        return f"{type(error).__name__}: {error}"


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frame = lambda rows: pd.DataFrame(rows, columns=["archive", "member", "member_index", "landed_at", "content", "damage"])
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            damage = _damage(content)
            if damage:
                yield frame([(archive, None, None, None, None, damage)])
                continue
            rows, size = [], 0
            with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tar:
                for i, info in enumerate(tar):
                    if not info.isfile():
                        continue
                    name = info.name.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
                    rows.append((archive, name, i, pd.Timestamp(info.mtime, unit="s"), tar.extractfile(info).read(), None))
                    size += info.size
                    if size >= BATCH_BYTES:
                        yield frame(rows)
                        rows, size = [], 0
            yield frame(rows)


def join_pieces(files: DataFrame) -> DataFrame:
    """``archive, content`` from ``file_name, content``: pieces, whose names end in three digits, joined in their order."""
    piece = F.regexp_extract("file_name", r"\.(\d{3})$", 1)
    named = files.select(F.regexp_replace("file_name", r"\.\d{3}$", "").alias("archive"), piece.alias("piece"), "content")
    parts = named.groupBy("archive", (F.col("piece") != "").alias("in_pieces")).agg(
        F.array_sort(F.collect_list(F.struct("piece", "content"))).alias("parts"))
    whole = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["content"]))
    return parts.select("archive", whole.alias("content"))


def archive_members(archives: DataFrame, spread: bool = True) -> DataFrame:
    """One row per regular member of ``archive, content``, and one with its ``damage`` for every damaged archive."""
    members = archives.select("archive", "content").mapInPandas(_members, MEMBER_SCHEMA)
    return members.repartition(archives.sparkSession.sparkContext.defaultParallelism) if spread else members


def documents_of(members: DataFrame, suffix: str = ".json") -> DataFrame:
    """Members named ``*suffix`` with their text as ``body``; bytes that are no UTF-8 are replaced."""
    named = members.where(F.col("member").endswith(suffix))
    return named.select("archive", "member", "member_index", "landed_at", F.make_valid_utf8(F.col("content").cast("string")).alias("body"))


def read_archives(spark: SparkSession, path: str, suffix: str = ".json", glob: str = "*.tar*",
                  spread: bool = True) -> DataFrame:
    """One row per archive member named ``*suffix``: ``archive, member, member_index,
    landed_at`` (the member's modification time) and ``body`` (UTF-8 text).

    ``path`` is a folder searched recursively for files matching ``glob``; pieces of an archive are joined.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select(F.col("path").alias("file_name"), "content"))
    return documents_of(archive_members(join_pieces(files), spread), suffix)


def as_detail_docs(members: DataFrame) -> DataFrame:
    """Archive members in the shape of landed detail files (``doc_id, path, landed_at, body``).

    ``doc_id`` is a stable 64-bit hash of archive and member position, computed per
    row (no global ordering, which would pass every member through one task).
    """
    return members.select(F.xxhash64("archive", "member_index").alias("doc_id"), F.col("member").alias("path"),
                          "landed_at", "body")
