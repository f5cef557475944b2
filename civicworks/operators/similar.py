"""Contracts whose descriptions are nearly the same."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicworks.operators.components import connected


def words_of(text: Column) -> Column:
    """The distinct words of a text in upper case, sorted; a word is a run of letters and digits."""
    found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, lambda w: F.upper(w))))


def meeting_keys(sets: DataFrame, least: float) -> DataFrame:
    """``one, size, low, high, class, key`` of sets ``one, size, hashes``: different sets that are alike have a ``key`` in common.

    Such sets differ in few words. With all words dealt into one part more than that, the sets agree on a whole part. They
    also share one of their first few words. A key is made of both. How many words may differ depends on both sizes, so
    these fall into classes: alike sets lie in the same class or in neighbouring ones, ``low`` and ``high``.
    """
    width = max(-math.log(least), 1e-9) * (1 + 1e-6)
    size_class = F.floor(F.ln("size") / width)
    classed = sets.withColumn("class", size_class).withColumn("first", F.slice(
        "hashes", F.lit(1), (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int")))
    near = F.array(*[F.struct((F.col("class") - i).alias("low"), (F.col("class") + j).alias("high")) for i, j in ((0, 0), (0, 1), (1, 0))])
    classed = classed.select("*", F.inline(near))
    biggest = F.floor(F.exp((F.col("low") + 1) * width) + 1e-6) + F.floor(F.exp((F.col("high") + 1) * width) + 1e-6)
    differing = F.floor(biggest * ((1 - least) / (1 + least)) + 1e-6)
    dealt = classed.withColumn("parts", differing + 1).where("parts > 1")
    parts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: F.xxhash64(
        "low", "high", i, F.filter("hashes", lambda h: F.pmod(h, F.col("parts")) == i)))
    keys = F.flatten(F.transform(parts, lambda part: F.transform("first", lambda word: F.xxhash64(part, word))))
    return dealt.select("one", "size", "low", "high", "class", F.explode(keys).alias("key"))


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of the distinct word sets ``id, words`` of which at least the share ``least`` of all words is common.

    Each set lists its words from the rarest to the most common. Sets meet only if they agree on a good part of their
    words, so a word that very many sets have does not bring all of them together.
    """
    rows = sets.select("id", F.explode("words").alias("word"))
    ranked = rows.join(rows.groupBy("word").agg(F.count("*").alias("n")), "word")
    ranked = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    ranked = ranked.select("id", F.xxhash64("id").alias("one"), F.col("ranked.word").alias("words")).withColumn("size", F.size("words")).checkpoint()
    keyed = meeting_keys(ranked.select("one", "size", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")), least)
    a = keyed.where("class = low").selectExpr("key", "one one_a", "size size_a")
    b = keyed.where("class = high").selectExpr("key", "one one_b", "size size_b")
    shorter = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("one_a") < F.col("one_b")))
    met = a.join(b, (a["key"] == b["key"]) & shorter & (F.col("size_a") >= F.col("size_b") * least - 1e-9)).select("one_a", "one_b").distinct()
    for side in "ab":
        met = met.join(ranked.select(*[F.col(c).alias(f"{c}_{side}") for c in ("one", "id", "words", "size")]), f"one_{side}")
    needed = (F.col("size_a") + F.col("size_b")) * (least / (1 + least)) - 1e-9
    return met.where(F.size(F.array_intersect("words_a", "words_b")) >= needed).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def similar_contracts(contracts: DataFrame, least: float = 0.9) -> DataFrame:
    """Groups of two or more contracts joined by chains of descriptions that share ``least`` of all their words.

    ``contracts`` has ``contractId``, once each, and ``description``. Contracts with exactly the same words are brought
    together first, so a description used very often takes part in the comparison once. Returns ``contractId``,
    ``group_id``, the group's smallest id, ``group_size`` and ``same_words``, whether another contract has the same words.
    """
    if not 0 < least <= 1 or math.isnan(least):
        raise ValueError("least must be above 0 and at most 1")
    worded = contracts.select("contractId", words_of(F.col("description")).alias("words")).where("size(words) > 0")
    worded = worded.withColumn("id", F.sha2(F.array_join("words", " "), 256)).checkpoint()
    sets = worded.groupBy("id").agg(F.first("words").alias("words"), F.count("*").alias("n"), F.min("contractId").alias("least_id"))
    sets = sets.checkpoint()
    roots = connected(similar_sets(sets.select("id", "words"), least)).withColumnRenamed("node", "id")
    rooted = sets.join(roots, "id", "left").select("id", "n", "least_id", F.coalesce("root", "id").alias("root"))
    groups = rooted.groupBy("root").agg(F.sum("n").alias("group_size"), F.min("least_id").alias("group_id")).where("group_size > 1")
    grouped = rooted.join(groups, "root").select("id", "group_id", "group_size", (F.col("n") > 1).alias("same_words"))
    return worded.join(grouped, "id").select("contractId", "group_id", "group_size", "same_words")
