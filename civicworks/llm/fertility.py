"""Quality rules from how a public vocabulary breaks up a text, next to plain rules on length and repetition."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm.common import documents, stored
from civicworks.llm.lookup import Seen, gather

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A text is rejected if a measure is this many robust standard deviations from its language's median.
WIDTH = 4.0
#: The measures, with the least standard deviation that a language is taken to have.
MEASURES = {"chars_per_token": 0.04, "fallback_share": 0.01, "token_entropy": 0.08}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SLICE = 500


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of three that occurs at least twice; ``words`` are numbers."""
    if len(words) < 4:
        return 0
    _, pairs = np.unique(words[:-2] * (np.int64(words.max()) + 1) + words[1:-1], return_inverse=True)
    _, at, counts = np.unique(pairs * (np.int64(words.max()) + 1) + words[2:], return_inverse=True, return_counts=True)
    twice, inside = counts[at] > 1, np.zeros(len(words), bool)
    for k in range(3):
        inside[k : len(words) - 2 + k] |= twice
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    return len(lines) - len(set(lines))


class _Measurer:
    """Measures texts word by word; what a word consists of is looked up once and remembered."""

    def __init__(self, model: bytes, kept: int = 150_000):
        self.pieces, self.kept = sentencepiece.SentencePieceProcessor(model_proto=model), kept
        self.is_byte = np.array([self.pieces.IsByte(i) for i in range(self.pieces.GetPieceSize())])
        self._forget()

    def _forget(self) -> None:
        self.seen, self.ids = Seen(), np.empty(0, np.int32)
        self.facts = np.empty((0, 3), np.int64)  # pieces, characters and symbols of each word

    def _learn(self, words: list[str]) -> None:
        ids = self.pieces.encode(words, num_threads=1)
        self.ids = np.concatenate((self.ids, np.array([i for row in ids for i in row], np.int32)))
        facts = [(len(row), len(word), sum(map(word.count, SYMBOLS))) for row, word in zip(ids, words)]
        self.facts = np.concatenate((self.facts, np.array(facts, np.int64).reshape(-1, 3)))

    def __call__(self, texts: list[str | None]) -> list[tuple]:
        if len(self.seen) > self.kept:
            self._forget()
        known, number = len(self.seen), self.seen.__getitem__
        split = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in texts]
        rows = [np.fromiter(map(number, words), np.int64, len(words)) for words in split]
        self._learn([w.decode("utf-8", "replace") for w in islice(self.seen, known, None)])
        begins = np.cumsum(self.facts[:, 0]) - self.facts[:, 0]
        return [self._measure(t or "", row, begins) for t, row in zip(texts, rows)]

    def _measure(self, text: str, words: np.ndarray, begins: np.ndarray) -> tuple:
        tokens, chars, symbols = self.facts[words].sum(axis=0).tolist()
        ids, counts = np.unique(self.ids[gather(begins[words], self.facts[words, 0])], return_counts=True)
        shares = counts / max(1, tokens)
        # The second term makes up for the kinds of token that a short text has not shown yet.
        entropy = -(shares * np.log2(shares)).sum() + max(0, len(ids) - 1) / (2 * np.log(2) * max(1, tokens))
        fallback = counts[self.is_byte[ids]].sum() / max(1, tokens)
        return (len(words), chars, symbols, repeated_lines(text), repeated_words(words), chars / max(1, tokens), fallback, entropy)


def measure(text: Column, model: bytes) -> Column:
    """Struct of the counts and measures of a text; a null text has no words."""

    @F.pandas_udf(", ".join([*(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)]))
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        measurer = _Measurer(model)
        for batch in batches:
            rows = [row for k in range(0, len(batch), SLICE) for row in measurer(batch.iloc[k : k + SLICE].tolist())]
            yield pd.DataFrame(rows, columns=[*COUNTS, *MEASURES])

    return measures(text)


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents with a ``lang``.

    Each language's bands come from the quartiles of all its documents that pass the base rules; documents without a
    language have bands of their own.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_q") for m in MEASURES]
    bands = measured.where("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(*quartiles)
    inside = [
        F.abs(F.col(m) - F.col(f"{m}_q")[1]) <= WIDTH * F.greatest(F.lit(least), (F.col(f"{m}_q")[2] - F.col(f"{m}_q")[0]) / 1.349)
        for m, least in MEASURES.items()
    ]
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    kept = ~F.col("base_failed") & F.coalesce(reduce(Column.__and__, inside), F.lit(False))
    return judged.withColumn("kept", kept).drop("band_lang", *[f"{m}_q" for m in MEASURES])


def fertility_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept, by the base rules and its language's bands."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    measured = documents(spark, tables_dir).select("doc_id", "lang", measure(F.col("text"), model).alias("m"))
    judged = judge(stored(measured.select("doc_id", "lang", "m.*"), "fertility"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", *MEASURES)
