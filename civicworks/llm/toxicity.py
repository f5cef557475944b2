"""Toxicity by a chain of linear classifiers, each of which sees the probabilities of the ones before."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm import ftrl
from civicworks.llm.common import documents, fit, hash_sample
from civicworks.llm.lookup import TokenHasher
from civicworks.llm.quality import SLICE, learnable

#: Words that tell the kinds of abuse apart among the documents labelled toxic. They only make training labels.
SEEDS = {
    "insult": ["clown", "fool", "idiot", "loser", "moron", "scum"],
    "contempt": ["disgusting", "garbage", "pathetic", "stupid", "trash", "worthless"],
}
CATEGORIES = ("insult", "contempt", "toxic")
WORDS = 1 << 18
#: Positions: words, then the earlier categories' probabilities, then the intercept.
SIZE = WORDS + len(CATEGORIES)
SAMPLE = 5_000
FOLDS = 2
TOXIC_FROM = 0.3
_letters = re.compile(r"[^\W\d_]+").findall


def _words_and_stems(text: str) -> list[str]:
    """Lower-case words and their first four letters, which inflected and compound forms share."""
    words = _letters(text.lower())
    return words + [f"{w[:4]}-" for w in words if len(w) >= 4]


def _distinct_words(hasher: TokenHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word and stem positions of each text, with the text that each belongs to."""
    tokens, sizes = hasher(texts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    both = np.unique(owner * WORDS + (tokens * np.uint32(0x9E3779B1) >> np.uint32(14)))
    return both % WORDS, both // WORDS


def _fit_one(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> np.ndarray:
    known = np.arange(WORDS, WORDS + earlier.shape[1])
    full = [(np.concatenate((at, known, [SIZE - 1])), np.concatenate((np.ones(len(at)), p, [1.0]))) for at, p in zip(rows, earlier)]
    return ftrl.train(full, labels, SIZE, passes=8, rate=3.0, l1=4.0)


def _predict(at: np.ndarray, owner: np.ndarray, earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    sums = np.bincount(owner, weights[at], minlength=len(earlier))
    return ftrl.sigmoid(sums + earlier @ weights[WORDS : WORDS + earlier.shape[1]] + weights[-1])


def _train(sample: pd.DataFrame) -> dict[str, np.ndarray]:
    """Fit the chain. Later models learn from probabilities that models without the row's own fold have given."""
    hasher = TokenHasher(_words_and_stems)
    rows = []
    for k in range(0, len(sample), SLICE):
        texts = sample["text"].iloc[k : k + SLICE].tolist()
        at, owner = _distinct_words(hasher, texts)
        rows += np.split(at, np.searchsorted(owner, np.arange(1, len(texts))))
    fold = np.arange(len(rows)) % FOLDS
    earlier, chain = np.empty((len(rows), 0)), []
    for category in CATEGORIES:
        labels = sample[category].to_numpy(float)
        chain.append(_fit_one(rows, earlier, labels))
        if category == CATEGORIES[-1]:
            break
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            if not len(inside) or not len(outside):
                continue
            weights = _fit_one([rows[i] for i in outside], earlier[outside], labels[outside])
            owner = np.repeat(np.arange(len(inside)), [len(rows[i]) for i in inside])
            unseen[inside] = _predict(np.concatenate([rows[i] for i in inside]), owner, earlier[inside], weights)
        earlier = np.column_stack((earlier, unseen))
    return {"chain": np.array(chain, np.float32)}


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """The chain's weights, learned from about ``sample`` rows of ``labels(doc_id, toxic)`` and their whole texts."""
    chosen = hash_sample(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", sample)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")
    kinds = {
        kind: F.when(F.coalesce(F.lower("text").rlike(rf"\b({'|'.join(words)})\b"), F.lit(False)), F.col("toxic")).otherwise(0)
        for kind, words in SEEDS.items()
    }
    model = fit(rows.withColumns(kinds), "doc_id", _train)
    return model.get("chain", np.zeros((len(CATEGORIES), SIZE), np.float32))


def toxicity(text: Column, chain: np.ndarray) -> Column:
    """Struct of the probabilities of all categories; a null text scores like an empty one."""

    @F.pandas_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = TokenHasher(_words_and_stems)
        for batch in batches:
            parts = [np.empty((0, len(CATEGORIES)))]
            for k in range(0, len(batch), SLICE):
                texts = batch.iloc[k : k + SLICE].tolist()
                at, owner = _distinct_words(hasher, texts)
                known = np.empty((len(texts), 0))
                for weights in chain:
                    known = np.column_stack((known, _predict(at, owner, known, weights)))
                parts.append(known)
            yield pd.DataFrame(np.concatenate(parts), columns=list(CATEGORIES))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by category, learned from the labels that are not held out."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(learnable(F.col("doc_id")))
    scores = toxicity(F.col("text"), train_toxicity(docs, labels)).alias("p")
    scored = docs.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), scores)
    return scored.select(
        "doc_id", "held_out", F.col("p.toxic").alias("score"), (F.col("p.toxic") >= TOXIC_FROM).cast("int").alias("predicted"), "p.insult", "p.contempt"
    )
