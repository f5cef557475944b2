"""SimHash near-duplicates: fingerprints of word shingles, linked where few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm.common import documents, stored
from civicworks.llm.components import components

SEED = 42
N_PIVOTS = 16
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


#: Reference fingerprints: rows of the 64-bit Walsh code, every two of which differ in 32 bits. Over all 64 rows the
#: mean square coordinate difference of two fingerprints equals their Hamming distance, so few far pairs pass the test.
PIVOTS = [_signed(sum(((5 * k % 64 & bit).bit_count() & 1) << bit for bit in range(64))) for k in range(N_PIVOTS)]


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = np.concatenate(([0], ends[:-1])), ends - 1
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts)
    )
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = (np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp`` of every row."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fp"))


def _table(df: DataFrame, fp: str, prefix: str) -> DataFrame:
    """Add the distances of a fingerprint to every pivot."""
    return df.withColumns({f"{prefix}{k}": F.bit_count(F.col(fp).bitwiseXOR(F.lit(p))) for k, p in enumerate(PIVOTS)})


def _near(a: str, b: str, table_a: str, table_b: str, max_bits: int) -> Column:
    """No pivot tells the two apart by more than ``max_bits``, and neither does the full comparison."""
    apart = [F.abs(F.col(f"{table_a}{k}") - F.col(f"{table_b}{k}")) <= max_bits for k in range(N_PIVOTS)]
    return reduce(Column.__and__, apart) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits)


def _slots(fps: DataFrame, max_bits: int) -> DataFrame:
    """Cut fingerprints into ``max_bits + 3`` bit groups and give a row for every choice of three of them.

    Fingerprints within ``max_bits`` bits agree in at least three groups, so they meet in a slot.
    """
    n = max_bits + 3
    cuts = [64 * k // n for k in range(n + 1)]
    groups = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [_signed(a | b | c) for a, b, c in combinations(groups, 3)]
    return fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("slot", "key"))


def link(fps: DataFrame, max_bits: int) -> DataFrame:
    """Components of distinct fingerprints ``fp`` under links of at most ``max_bits`` bits, as ``node, root``.

    First every member of a slot is compared with the slot's smallest and
    largest fingerprint. That joins dense groups by star-shaped links instead of all their pairs and settles slots of up
    to three members. In larger slots that still hold several components, the members outside the largest one are
    compared with the members of other components. All joins are merged: broadcast tables would pile up in the driver.
    """
    slots = _slots(fps, max_bits)
    ends = slots.groupBy("slot", "key").agg(F.count("*").alias("n"), F.min("fp").alias("low"), F.max("fp").alias("high"))
    ends = _table(_table(ends.where("n > 1"), "low", "l"), "high", "h")
    members = _table(slots, "fp", "p").join(ends.hint("merge"), ["slot", "key"])
    members = stored(
        members.select(
            "slot", "key", "n", "fp", "low", "high",
            _near("fp", "low", "p", "l", max_bits).alias("to_low"), _near("fp", "high", "p", "h", max_bits).alias("to_high"),
        ),
        "simhash-slots",
    )
    stars = components(
        members.where("to_low").selectExpr("fp a", "low b").union(members.where("to_high").selectExpr("fp a", "high b"))
    )
    crowded = members.where("n > 3").join(stars.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
    crowded = stored(crowded.select("slot", "key", "fp", F.coalesce("root", "fp").alias("root")), "simhash-crowded")
    sizes = crowded.groupBy("slot", "key", "root").count()
    mixed = sizes.groupBy("slot", "key").agg(F.count("*").alias("roots"), F.max_by("root", "count").alias("main"))
    open_slots = _table(crowded, "fp", "p").join(mixed.where("roots > 1").drop("roots").hint("merge"), ["slot", "key"])
    rest = open_slots.where("root <> main").select(
        "slot", "key", F.col("fp").alias("other"), F.col("root").alias("other_root"), *[F.col(f"p{k}").alias(f"o{k}") for k in range(N_PIVOTS)]
    )
    bridges = (
        open_slots.join(rest.hint("merge"), ["slot", "key"])
        .where((F.col("root") != F.col("other_root")) & _near("fp", "other", "p", "o", max_bits))
        .selectExpr("root a", "other_root b")
    )
    return components(stars.selectExpr("node a", "root b").union(bridges))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of its group. A null or blank text has
    fingerprint zero and is linked like any other. Repeated rows each get their row; a null ``doc_id`` never names a
    group unless the group has no other.
    """
    marked = stored(fingerprints(docs, shingle), "simhash-fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = link(distinct.select("fp"), max_bits)
    rooted = distinct.join(links.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups.hint("merge"), "root").select("fp", "component_id")
    return marked.join(named.hint("merge"), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to four differing bits."""
    return near_duplicates(documents(spark, tables_dir), shingle=4, max_bits=4)
