"""Export layouts of enriched contracts: flat (54 columns) and nested (24 columns)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicworks.schemas import CONTRACT_SCALARS

JSON_COLUMNS = ["procurement", "links", "imageSummary", "components", "bidders", "coordinates"]
ARRAY_COLUMNS = ["components", "bidders", "coordinates"]


def pack_json(col: Column, is_array: bool) -> Column:
    """Compact JSON text with null fields kept; null when the value is null or an empty list."""
    text = F.to_json(col, {"ignoreNullFields": "false"})
    return F.when(F.size(col) > 0, text) if is_array else F.when(col.isNotNull(), text)


def _json_columns() -> list[Column]:
    return [pack_json(F.col(c), c in ARRAY_COLUMNS).alias(f"{c}_json") for c in JSON_COLUMNS]


def flatten_contract(enriched: DataFrame) -> DataFrame:
    """One flat row per contract: scalars, location, place, JSON collections, counts, first component, winner."""
    first = F.get(F.col("components"), 0)
    winner = F.get(F.filter("bidders", lambda b: F.coalesce(b["isWinner"], F.lit(False))), 0)
    return enriched.select(
        *[F.col(n) for n, _ in CONTRACT_SCALARS],
        *[F.col(f"location.{f}").alias(f"location_{f}") for f in ["region", "province", "infraType"]],
        *[F.col(f"location.coordinates.{f}").alias(f"location_coordinates_{f}") for f in ["latitude", "longitude", "verified"]],
        *[F.col(f"psgc.{lvl}_name").alias(f"psgc_{lvl}_name") for lvl in ["barangay", "municipality", "province", "region"]],
        F.col("psgc.psgc_code").alias("psgc_code"), F.col("psgc.location_type").alias("psgc_location_type"),
        *_json_columns(),
        *[F.coalesce(F.size(c), F.lit(0)).cast("bigint").alias(f"{c}_count") for c in ARRAY_COLUMNS],
        first["componentId"].alias("component_id"), first["description"].alias("component_description"),
        first["typeOfWork"].alias("component_typeOfWork"), first["region"].alias("component_region"),
        first["province"].alias("component_province"),
        winner["name"].alias("winner_name"), winner["pcabId"].alias("winner_pcabId"),
    )


NESTED_SCALARS = ["contractId", "description", "category", "status", "budget", "amountPaid", "progress", "contractor",
                  "startDate", "completionDate", "infraYear", "programName", "sourceOfFunds", "isLive", "latitude",
                  "longitude"]


def nest_contract(enriched: DataFrame) -> DataFrame:
    """24 columns: 16 scalars, the ``location`` and ``psgc`` structs (always built), 6 JSON texts.

    Absent ``isLive`` and ``verified`` read false.
    """
    loc = F.struct(
        F.col("location.region").alias("region"), F.col("location.province").alias("province"),
        F.col("location.infraType").alias("infraType"),
        F.struct(F.col("location.coordinates.latitude").alias("latitude"),
                 F.col("location.coordinates.longitude").alias("longitude"),
                 F.coalesce(F.col("location.coordinates.verified"), F.lit(False)).alias("verified")).alias("coordinates"),
    )
    psgc = F.struct(*[F.col(f"psgc.{f}").alias(f) for f in
                      ["barangay_name", "municipality_name", "province_name", "region_name", "psgc_code", "location_type"]])
    cols = [F.coalesce(F.col(c), F.lit(False)).alias(c) if c == "isLive" else F.col(c) for c in NESTED_SCALARS]
    return enriched.select(*cols, loc.alias("location"), psgc.alias("psgc"), *_json_columns())


def enriched_documents(enriched: DataFrame) -> DataFrame:
    """One JSON text per document: the envelope it landed in, with the enriched contract as ``data``.

    ``status`` and ``code`` are written only when the landed envelope had them.
    """
    data_cols = [c for c in enriched.columns if c not in ("doc_id", "landed_at", "path", "env_status", "env_code")]
    data = F.to_json(F.struct(*[F.col(c) for c in data_cols]), {"ignoreNullFields": "false"})
    head = F.concat(
        F.when(F.col("env_status").isNotNull(), F.concat(F.lit('"status":'), F.col("env_status").cast("string"), F.lit(",")))
        .otherwise(F.lit("")),
        F.when(F.col("env_code").isNotNull(), F.concat(
            F.lit('"code":'), F.regexp_replace(F.to_json(F.array("env_code")), r"^\[|\]$", ""), F.lit(",")))
        .otherwise(F.lit("")),
    )
    text = F.concat(F.lit("{"), head, F.lit('"data":'), data, F.lit("}"))
    return enriched.select("doc_id", text.alias("value"))
