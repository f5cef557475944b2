"""Language identification with error-correcting output codes over letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm.common import documents, fit, hash_sample
from civicworks.llm.ftrl import sigmoid

#: Hashed trigram counts of a text.
SIZE = 4096
#: At most about this many documents with a known language train the model.
SAMPLE = 3_000
STEPS = 300
UNKNOWN = "und"
#: A text is ambiguous if its second language is nearly as likely: less than this ahead.
CLEAR_LEAD = 0.2

_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _trigrams(text: str | None) -> np.ndarray:
    """Square roots of a text's trigram shares. Bytes of letters count; all else is one space between words."""
    folded = _FOLD[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    folded = np.concatenate(([np.uint32(32)], folded, [np.uint32(32)]))
    folded = folded[np.append(True, (folded[1:] != 32) | (folded[:-1] != 32))]
    codes = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    counts = np.bincount((codes * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=SIZE)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class: rows of a Walsh code, without columns that are constant or repeated."""
    length = max(16, 1 << (2 * classes - 1).bit_length())
    rows, columns = np.arange(1, classes + 1)[:, None], np.arange(length)
    code = 1 - 2 * (np.bitwise_count(rows & columns) % 2).astype(int)
    code = np.unique(code * code[:1], axis=1)
    return code[:, np.abs(code.sum(axis=0)) < classes] if classes > 1 else code


def _train(sample: pd.DataFrame) -> dict[str, np.ndarray]:
    """One binary classifier for each column of the code, fitted together by gradient steps with momentum."""
    languages, y = np.unique(sample["lang"].to_numpy(str), return_inverse=True)
    code = codewords(len(languages))
    x = np.stack([_trigrams(t) for t in sample["text"]])
    target = (code[y] > 0).astype(np.float32)
    share = (1 / np.bincount(y))[y, None].astype(np.float32) / len(languages)  # all languages weigh the same
    weights = np.zeros((SIZE, code.shape[1]), np.float32)
    bias, step, bias_step = np.zeros(code.shape[1], np.float32), weights * 0, 0
    for _ in range(STEPS):
        slope = (sigmoid(x @ weights + bias) - target) * share
        step = 0.9 * step - 20 * (x.T @ slope + 1e-5 * weights)
        bias_step = 0.9 * bias_step - 2 * slope.sum(axis=0)
        weights, bias = weights + step.astype(np.float32), bias + bias_step
    right = (((x @ weights + bias) > 0) == (target > 0)).T @ share[:, 0]
    return {"languages": languages, "code": code, "weights": weights, "bias": bias, "trust": np.maximum(right - 0.5, 0.01) * 2}


def train_language(docs: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Learn languages from about ``sample`` rows of ``docs`` with a ``lang`` and a ``text``."""
    return fit(hash_sample(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"), "doc_id", sample), "doc_id", _train)


def language(text: Column, model: dict[str, np.ndarray]) -> Column:
    """Struct ``lang_pred, score, ambiguous``. A text without a letter is ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_decode(t, model) for t in batch], columns=["lang_pred", "score", "ambiguous"])

    return predict(text)


def _decode(text: str | None, model: dict[str, np.ndarray]) -> tuple[str, float, bool]:
    """The language whose codeword costs the classifiers least; reliable classifiers weigh more."""
    if not model or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    margins = _trigrams(text) @ model["weights"] + model["bias"]
    losses = np.logaddexp(0, -model["code"] * margins) @ model["trust"]
    odds = np.exp(losses.min() - losses)
    odds /= odds.sum()
    best = int(np.argmax(odds))
    lead = odds[best] - np.partition(odds, -2)[-2] if len(odds) > 1 else 1.0
    return str(model["languages"][best]), float(odds[best]), bool(lead < CLEAR_LEAD)


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document from its text alone, learned from the documents that are not held out."""
    docs = documents(spark, tables_dir)
    model = train_language(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
