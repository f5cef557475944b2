"""Gazetteer: resolve every place to its barangay, municipality, province and region names.

The gazetteer is one bounded dimension table for the whole data set (tens of
thousands of entries), so its joins are broadcast after a size check; the parent
climb is a fixed number of broadcast lookups, one per level, never a per-row loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ["barangay", "municipality", "province", "region"]
MAX_BROADCAST_ROWS = 2_000_000

# Accented Latin letters and their ASCII fold, for name comparison.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÈÉÊËèéêëÌÍÎÏìíîïÒÓÔÕÖòóôõöÙÚÛÜùúûüÑñÇçÝýÿ"
FOLDED = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuNnCcYyy"


def level_of(type_col: Column) -> Column:
    """Hierarchy level of a place type: barangay, municipality (or city), province, region; else null."""
    t = F.lower(type_col)
    return (F.when(t == "barangay", "barangay").when(t.isin("municipality", "city"), "municipality")
            .when(t == "province", "province").when(t == "region", "region"))


def name_key(col: Column) -> Column:
    """Comparison form of a place name: accents folded, upper case, single spaces, stripped."""
    return F.trim(F.regexp_replace(F.upper(F.translate(col, ACCENTED, FOLDED)), r"\s+", " "))


def bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint a dimension only after checking it is small; otherwise leave it to the planner."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _stops(parent: Column) -> Column:
    return parent.isNull() | (parent == "") | parent.rlike("^0+$")


def resolve_hierarchy(gazetteer: DataFrame, max_depth: int = 10) -> DataFrame:
    """One row per entry: ``psgc_code``, the four level names, ``location_type`` (type as given).

    The entry fills its own level; each ancestor fills its level only if still empty,
    so the nearest wins. The climb stops at a null, empty or all-zero parent, at a
    parent that names no entry, or after ``max_depth`` steps (which also ends cycles).
    Lookups of a code take the first entry by ``ord``.
    """
    g = gazetteer.select("psgc_id", "name", "type", "parent_psgc_id", "ord")
    first = g.groupBy("psgc_id").agg(F.min_by(F.struct("name", "type", "parent_psgc_id"), F.col("ord")).alias("e"))
    # The lookup is read once per level: cut its lineage in the shared checkpoint folder.
    lookup = bounded(first.select(F.col("psgc_id").alias("p_id"), F.col("e.name").alias("p_name"),
                                  level_of(F.col("e.type")).alias("p_level"),
                                  F.col("e.parent_psgc_id").alias("p_parent")).checkpoint())
    own = level_of(F.col("type"))
    cur = g.select(
        F.col("psgc_id").alias("psgc_code"), F.col("type").alias("location_type"), "name", "ord",
        *[F.when(own == lvl, F.col("name")).alias(f"{lvl}_name") for lvl in LEVELS],
        F.when(~_stops(F.col("parent_psgc_id")), F.col("parent_psgc_id")).alias("cur"),
    )
    for _ in range(max_depth):
        j = cur.join(lookup, cur["cur"] == lookup["p_id"], "left")
        cur = j.select(
            "psgc_code", "location_type", "name", "ord",
            *[F.coalesce(F.col(f"{lvl}_name"), F.when(F.col("p_level") == lvl, F.col("p_name"))).alias(f"{lvl}_name")
              for lvl in LEVELS],
            F.when(F.col("p_id").isNotNull() & ~_stops(F.col("p_parent")), F.col("p_parent")).alias("cur"),
        )
    return cur.drop("cur")


def resolved_places(gazetteer: DataFrame, max_depth: int = 10) -> DataFrame:
    """``resolve_hierarchy`` materialised once in the shared checkpoint folder.

    Matching reads the resolved gazetteer several times (size checks, the similarity
    join, the code lookup); the bounded table is computed once and read back.
    """
    return resolve_hierarchy(gazetteer, max_depth).checkpoint()
