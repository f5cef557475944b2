"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, tables_dir)`` and gets what the stage before it has written. All but the last return
the columns of ``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm.bpe import Vocabulary, encode, vocabulary_file
from civicworks.llm.common import documents, stored
from civicworks.llm.lines import drop_repeated_lines
from civicworks.llm.mixing import apply_mixture, letter_share, plan_mixture, sized
from civicworks.llm.quality import REJECT_BELOW, quality_score, trained_on_labels
from civicworks.llm.simhash import near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = trained_on_labels(spark, tables_dir)
    return docs.where(quality_score(F.col("text"), weights) >= REJECT_BELOW)


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that earlier documents have; a document that had lines and loses them all goes too."""
    left = drop_repeated_lines(docs).where("n_lines = 0 or n_removed < n_lines")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, then the smallest hash of the row.

    A row without an id stays only if no row of its group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*COLUMNS).alias("row"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=4, max_bits=4)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count("*").alias("_rows"))
    first = stored(first.withColumnRenamed("doc_id", "_first"), "simhash-firsts")
    kept = docs.withColumn("_key", key).join(first.hint("merge"), F.col("_key").eqNullSafe(F.col("_first")))
    # Only rows that are equal in every column share a key, so just these need to be brought together.
    return kept.where("_rows = 1").union(kept.where("_rows > 1").dropDuplicates(["_key"])).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target sizes."""
    rows = sized(docs, letter_share(F.col("text")))
    plan = plan_mixture(stored(rows.select("source", "size", "draw"), "mixture-sizes"))
    mixed = apply_mixture(rows, plan).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text: its documents' ids, sources and token ids."""
    coded = encode(docs, Vocabulary(vocabulary_file()))
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("SimHash near-dedup", one_of_each),
    ("source mixing", mixed_sources),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written before the next one reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
