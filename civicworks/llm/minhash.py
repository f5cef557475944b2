"""Document fingerprints by one-permutation MinHash, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicworks.llm.common import SPACE, documents

SHINGLE = 5
#: Bins of the hash range, told apart by a hash's top eight bits, and the low-order bits kept of each bin's minimum.
BINS = 256
KEPT_BITS = 4
#: Other bins that an empty bin tries before it looks through all that have a hash.
TRIES = 8
_LOW = (1 << 56) - 1


def _bin(value: Column) -> Column:
    return F.shiftright(value, 56)


def _hash_or_null(bins: Column, at: Column) -> Column:
    value = F.get(bins, at)
    return F.when(value.bitwiseAND(F.lit(_LOW)) != _LOW, value)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a string of 256 hex digits, one for each bin; equal texts have equal ones.

    Every shingle of five words is hashed once (a shorter text is one shingle), and each bin keeps its least hash. An
    empty bin takes the hash of another bin: the first in an order of its own that has one, so that two texts choose
    alike. The digit is the low-order bits of the bin's hash, hashed once more with the bin's number: a hash that fills
    many bins then agrees with another by chance in each bin by itself. A null text counts as empty, and texts without
    words have a fingerprint of their own.

    All steps work inside the row, so a text of any length costs no shuffle.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), lambda w: w != "")
    numbers = F.sequence(F.lit(0), F.lit(BINS - 1))
    # The greatest value of every bin marks the bin and, where it stays the least, shows that the bin is empty.
    marks = F.array(*[F.lit((k << 56) | _LOW) for k in range(-BINS // 2, BINS // 2)])
    steps = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("_words") - SHINGLE, F.lit(0))
    shingles = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(SHINGLE)])
    )
    shingles = F.when(F.size("_words") > 0, shingles).otherwise(F.array().cast("array<bigint>"))
    steps = steps.withColumn("_sorted", F.sort_array(F.concat(shingles, marks)))
    steps = steps.withColumn(
        "_bins", F.filter("_sorted", lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(F.col("_sorted"), i - 1))))
    )
    steps = steps.withColumn("_full", F.filter("_bins", lambda x: x.bitwiseAND(F.lit(_LOW)) != _LOW))

    def filled(k: Column) -> Column:
        tries = [_hash_or_null(F.col("_bins"), F.pmod(F.xxhash64(k, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
        nearest = F.array_min(F.transform("_full", lambda x: F.struct(F.xxhash64(k, _bin(x)).alias("order"), x.alias("hash"))))
        rest = F.when(F.size("_full") > 0, nearest["hash"]).otherwise(F.lit(_LOW))
        return F.coalesce(_hash_or_null(F.col("_bins"), k), *tries, rest)

    digit = lambda k: F.substr(F.lit("0123456789abcdef"), F.xxhash64(k, filled(k)).bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))
    return steps.withColumn(name, F.array_join(F.transform(numbers, digit), "")).drop("_words", "_sorted", "_bins", "_full")


def likeness(one: str, other: str) -> Column:
    """Estimated share of shingles that two texts have in common, from their fingerprints.

    Digits also agree by chance, once in sixteen; the estimate takes that out.
    """
    same = F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b)
    chance = 1 / (1 << KEPT_BITS)
    share = F.size(F.filter(same, lambda x: x)) / F.lit(BINS)
    return F.greatest(F.lit(0.0), (share - chance) / (1 - chance))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the next row by ascending ``doc_id``; the last row gets the first's.

    The ids are cut at their quantiles, so each range is sorted by a task of its own. Only the first row of each range
    is looked up from outside it.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 10_000)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))))

    starts = ranged.groupBy("_range").agg(F.min("doc_id").alias("_start"))
    order = Window.orderBy("_range")
    first = F.min_by("_start", "_range").over(Window.partitionBy())
    starts = starts.select(F.col("_range").alias("_of"), F.coalesce(F.lead("_start").over(order), first).alias("_id"))
    heads = docs.join(F.broadcast(starts), F.col("doc_id").eqNullSafe(F.col("_id")))  # a row for each range
    heads = heads.groupBy("_of").agg(F.min(F.struct(*columns)).alias("_head"))

    inside = Window.partitionBy("_range").orderBy("doc_id", *columns)
    ranged = ranged.withColumn("_next", F.lead(F.struct(*columns)).over(inside))
    joined = ranged.join(heads, F.col("_range") == F.col("_of"), "left")
    return joined.withColumn("next", F.coalesce("_next", "_head")).drop("_range", "_next", "_of", "_head")


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them.

    The edited text has the last half of its characters replaced by as many from the start of the next document.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_fingerprint(docs), ["text", "fingerprint"])
    n_chars, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - half), F.substr(F.col("next.text"), F.lit(1), half))
    docs = docs.select("doc_id", "fingerprint", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), F.col("next.fingerprint").alias("next_fingerprint"))
    docs = with_fingerprint(docs, "edited", "edited_fingerprint")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
