"""All profile counts in one long table, one grouping-sets aggregate per grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicworks.functions.predicates import present

CONTRACT_SETS = {
    "infra_type": ["infraType"], "region": ["region"], "province": ["province"], "year": ["infraYear"],
    "region_province": ["region", "province"], "region_infra": ["region", "infraType"],
    "region_year": ["region", "infraYear"], "year_province": ["infraYear", "province"],
    "place_barangay": ["barangay_name"], "place_municipality": ["municipality_name"],
    "place_province": ["province_name"], "place_region": ["region_name"], "match_level": ["location_type"],
    "place_region_infra": ["region_name", "infraType"], "place_region_year": ["region_name", "infraYear"],
}
COMPONENT_SETS = {
    "work_type": ["typeOfWork"], "infra_work": ["infraType", "typeOfWork"],
    "year_infra": ["infraYear", "infraType"], "year_work": ["infraYear", "typeOfWork"],
}


def _grouped(rows: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    cols = sorted({c for s in sets.values() for c in s})
    keyed = rows.select(*[F.when(present(F.col(c)), F.col(c)).alias(c) for c in cols])
    gid_of = {}
    for name, s in sets.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)
        gid_of[gid] = (name, s)
    agg = keyed.groupingSets([[F.col(c) for c in s] for s in sets.values()], *cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.grouping_id().alias("gid"))
    names = F.create_map(*[F.lit(x) for gid, (name, _) in gid_of.items() for x in (gid, name)])
    key1 = F.create_map(*[x for gid, (_, s) in gid_of.items() for x in (F.lit(gid), F.col(s[0]))])
    key2 = F.create_map(*[x for gid, (_, s) in gid_of.items()
                          for x in (F.lit(gid), F.col(s[1]) if len(s) > 1 else F.lit(None).cast("string"))])
    out = agg.select(F.element_at(names, F.col("gid")).alias("grouping"),
                     F.element_at(key1, F.col("gid")).alias("key1"), F.element_at(key2, F.col("gid")).alias("key2"),
                     "n", "gid")
    two = F.element_at(F.create_map(*[F.lit(x) for gid, (_, s) in gid_of.items() for x in (gid, len(s) > 1)]), F.col("gid"))
    return out.where(F.col("key1").isNotNull() & (~two | F.col("key2").isNotNull())).drop("gid")


def profile_all(enriched: DataFrame, components: DataFrame) -> DataFrame:
    """``(grouping, key1, key2, n)`` for every profile grouping, contracts and components.

    Each grain is one scan with one grouping-sets aggregate (partial aggregation on
    every partition); missing keys are left out.
    """
    contracts = enriched.select("infraType", "infraYear", F.col("location.region").alias("region"),
                                F.col("location.province").alias("province"),
                                *[F.col(f"psgc.{f}").alias(f) for f in
                                  ["barangay_name", "municipality_name", "province_name", "region_name", "location_type"]])
    return _grouped(contracts, CONTRACT_SETS).unionByName(_grouped(components, COMPONENT_SETS))
