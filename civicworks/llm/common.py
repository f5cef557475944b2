"""What the corpus operators share: the word rule, stored intermediate tables and fitting on a bounded sample."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.session import ensure_checkpoint_dir

#: A word is a run of characters other than the six ASCII white-space characters. ``bytes.split()`` uses the same rule.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def new_folder(spark: SparkSession, job: str) -> str:
    """Path of a folder below the shared checkpoint folder that no earlier run has used."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no earlier work, and later reads prune columns.
    """
    spark = df.sparkSession
    path = new_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``, so that reruns agree."""
    total = df.count()
    if total <= rows:
        return df
    share = int(rows / total * 1_000_000)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < share)


def fit(sample: DataFrame, key: str, trainer: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Train a model on a bounded sample in one task and return its arrays.

    Rows reach the trainer in an order fixed by ``key``, so equal input gives an equal model.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        out = io.BytesIO()
        if parts:
            np.savez(out, **trainer(pd.concat(parts, ignore_index=True)))
        yield pd.DataFrame({"model": [out.getvalue()]})

    rows = sample.repartition(1).sortWithinPartitions(F.xxhash64(F.col(key)), key).mapInPandas(run, "model binary")
    models = [r.model for r in rows.collect() if r.model]
    if not models:
        return {}
    with np.load(io.BytesIO(models[0])) as arrays:
        return {name: arrays[name] for name in arrays.files}
