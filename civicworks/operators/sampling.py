"""Per-category samples: the first contracts of each work type, filed under one infra-type folder.

The ranking is a per-key top-k (``row_number`` with a limit), which Spark runs as a
partial limit before the shuffle, so a work type holding a large share of all
components sends at most ``per_type`` rows per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicworks.functions.predicates import present
from civicworks.functions.text import safe_name


def work_type_samples(contracts: DataFrame, per_type: int = 10, max_dir_len: int = 100) -> DataFrame:
    """``typeOfWork, contractId, rank, infraType, infra_dir, work_dir``.

    Per work type (a present component ``typeOfWork``, compared exactly), the
    ``per_type`` smallest distinct ``contractId`` values, ranked from 1. Each work type
    is filed under one category: the smallest present top-level ``infraType`` among all
    contracts having it; work types without one are left out. Folder names are safe
    names, the work folder cut to ``max_dir_len`` characters.
    """
    pairs = contracts.select("contractId", "infraType", F.explode("components").alias("c")).where(
        present(F.col("c.typeOfWork"))).select(F.col("c.typeOfWork").alias("typeOfWork"), "contractId", "infraType")
    category = pairs.where(present(F.col("infraType"))).groupBy("typeOfWork").agg(F.min("infraType").alias("infraType"))
    w = Window.partitionBy("typeOfWork").orderBy("contractId")
    ranked = (pairs.select("typeOfWork", "contractId").distinct()
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_type))
    return ranked.join(category, "typeOfWork").select(
        "typeOfWork", "contractId", F.col("rank").cast("int").alias("rank"), "infraType",
        safe_name(F.col("infraType")).alias("infra_dir"), safe_name(F.col("typeOfWork"), max_dir_len).alias("work_dir"))


def sample_documents(samples: DataFrame, contracts: DataFrame) -> DataFrame:
    """One document per sample row, keyed by its folders, ready to be written partitioned by ``infra_dir`` and ``work_dir``.

    Documents without an id all read ``Unknown``. The document is therefore looked up by its ``doc_id``: the earliest
    one with the sample's id that holds the sample's work type.
    """
    meta = ("doc_id", "landed_at", "path", "env_status", "env_code")
    body = F.struct(*[F.col(c) for c in contracts.columns if c not in meta])
    docs = contracts.select("doc_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))
    holders = contracts.select("doc_id", "contractId", F.explode("components").alias("c")).select(
        "doc_id", "contractId", F.col("c.typeOfWork").alias("typeOfWork"))
    first = holders.groupBy("typeOfWork", "contractId").agg(F.min("doc_id").alias("doc_id"))
    return samples.join(first, ["typeOfWork", "contractId"]).join(docs, "doc_id").select(
        "infra_dir", "work_dir", "contractId", "rank", "document")
