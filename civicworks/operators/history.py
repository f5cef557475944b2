"""Versions of contracts over all loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicworks.functions.jsontext import json_paths
from civicworks.sources.documents import document_status, is_json_object


def contract_records(store: DataFrame, docs: DataFrame) -> DataFrame:
    """Every record of every contract: ``contractId, valid_from, doc_id, record``; the stored one has no time.

    Store entries without an object ``data`` and documents that cannot be loaded are left out.
    """
    def data(text: str):
        return F.try_variant_get(F.try_parse_json(text), "$.data", "variant").alias("record")

    stored = store.where(is_json_object(F.col("json"))).select(
        F.col("contract_id").alias("contractId"), F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("bigint").alias("doc_id"), data("json"))
    landed = document_status(docs).where("reason IS NULL").select(
        F.col("contract_id").alias("contractId"), F.col("landed_at").cast("timestamp").alias("valid_from"), "doc_id", data("body"))
    return stored.union(landed).where(F.schema_of_variant("record").startswith("OBJECT"))


def contract_history(records: DataFrame) -> DataFrame:
    """One row per version of a contract, with the paths that changed since the version before.

    A record that says the same as the one before it, whatever the order of its members, starts no version; a return to
    an older state does.
    """
    keyed = records.withColumn("key", F.struct("contractId", "doc_id"))
    fields = json_paths(keyed, "key", "record").groupBy("key").agg(F.collect_list(F.struct("path", "value")).alias("fields"))
    values = keyed.select(
        "key", "valid_from", F.try_variant_get("record", "$.status", "string").alias("status"),
        F.try_variant_get("record", "$.progress", "double").alias("progress"),
        F.try_variant_get("record", "$.amountPaid", "double").alias("amountPaid"))
    same_key = (F.col("key.contractId") == F.col("k.contractId")) & F.col("key.doc_id").eqNullSafe(F.col("k.doc_id"))
    told = values.join(fields.withColumnRenamed("key", "k"), same_key, "left").withColumn(
        "fields", F.coalesce("fields", F.array().cast("array<struct<path:string,value:string>>")))

    order = Window.partitionBy("key.contractId").orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("key.doc_id"))
    told = told.withColumn("before", F.lag("fields").over(order))
    differing = F.concat(F.array_except("fields", "before"), F.array_except("before", "fields"))
    told = told.withColumn("changed", F.array_sort(F.array_distinct(differing["path"])))
    versions = told.where("before IS NULL OR size(changed) > 0")
    return versions.select(
        "key.contractId", F.row_number().over(order).cast("bigint").alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "status", "progress", "amountPaid",
        F.coalesce("changed", F.array().cast("array<string>")).alias("changed_paths"))
