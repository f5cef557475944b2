"""Document quality by logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm import ftrl
from civicworks.llm.common import documents, fit, hash_sample
from civicworks.llm.lookup import TokenHasher

#: Weights of the model; the last one is the intercept.
SIZE = 1 << 18
#: At most about this many labelled documents train the model.
SAMPLE = 5_000
PASSES = 4
REJECT_BELOW = 0.3
SLICE = 500


def _ngrams(hasher: TokenHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens and token pairs of all texts, text by text, and their number for each text.

    A token next to its like gives the same pair whatever the token is.
    """
    tokens, sizes = hasher(texts)
    ends = np.cumsum(sizes)
    pairs = tokens * np.uint32(0x9E3779B1) ^ np.roll(tokens, -1)
    pairs[tokens == np.roll(tokens, -1)] = 1
    pairs[ends[sizes > 0] - 1] = 0  # the last token of a text has no pair
    both = np.column_stack((tokens, pairs)).ravel()
    return (both * np.uint32(0x85EBCA6B) >> np.uint32(14)).astype(np.int64) % (SIZE - 1), 2 * sizes


def _train(sample: pd.DataFrame) -> dict[str, np.ndarray]:
    hasher, rows = TokenHasher(), []
    for k in range(0, len(sample), SLICE):
        flat, sizes = _ngrams(hasher, sample["text"].iloc[k : k + SLICE].tolist())
        for at in np.split(flat, np.cumsum(sizes)[:-1]):
            at, counts = np.unique(at, return_counts=True)
            rows.append((np.append(at, SIZE - 1), np.append(counts / np.sqrt(max(1, counts.sum())), 1.0)))
    weights = ftrl.train(rows, sample["label"].to_numpy(float), SIZE, PASSES, rate=0.3, l1=0.05)
    return {"weights": weights.astype(np.float32)}


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Model weights, learned from about ``sample`` rows of ``labels(doc_id, quality)`` and their whole texts."""
    chosen = hash_sample(labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")), "doc_id", sample)
    model = fit(docs.select("doc_id", "text").join(chosen, "doc_id"), "doc_id", _train)
    return model.get("weights", np.zeros(SIZE, np.float32))


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is of good quality, as a sparse dot product; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = TokenHasher()
        for batch in batches:
            scores = []
            for k in range(0, len(batch), SLICE):
                at, sizes = _ngrams(hasher, batch.iloc[k : k + SLICE].tolist())
                upto = np.concatenate(([0.0], np.cumsum(weights[at], dtype=float)))
                ends = np.cumsum(sizes)
                sums = upto[ends] - upto[ends - sizes]
                scores.append(ftrl.sigmoid(sums / np.sqrt(np.maximum(1, sizes)) + weights[-1]))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return score(text)


def learnable(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; the others, a fifth, are held out."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) != 0


def trained_on_labels(spark: SparkSession, tables_dir: str) -> np.ndarray:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(learnable(F.col("doc_id")))
    return train_quality(documents(spark, tables_dir), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    score = quality_score(F.col("text"), trained_on_labels(spark, tables_dir))
    scored = documents(spark, tables_dir).select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))
