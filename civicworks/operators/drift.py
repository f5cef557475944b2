"""How listing rows and detail documents drift apart from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicworks.functions.jsontext import json_paths
from civicworks.sources.documents import is_json_object
from civicworks.sources.listings import page_items


def _spans(versions: DataFrame, key: str, newest: list) -> DataFrame:
    """Give each version the days ``since`` to before ``upto`` on which it is the key's latest; the day's last one counts."""
    last = Window.partitionBy(key, "since").orderBy(*newest)
    days = Window.partitionBy(key).orderBy("since")
    kept = versions.withColumn("_rn", F.row_number().over(last)).where("_rn = 1").drop("_rn")
    return kept.withColumn("upto", F.coalesce(F.lead("since").over(days), F.expr("DATE'9999-12-31'")))


def detail_spans(docs: DataFrame) -> DataFrame:
    """``contractId, since, upto, record``: every detail record and the days on which it was current."""
    data = F.try_variant_get(F.try_parse_json("body"), "$.data", "variant")
    parsed = docs.where(is_json_object(F.col("body"))).select("doc_id", "landed_at", data.alias("record"))
    parsed = parsed.where(F.schema_of_variant("record").startswith("OBJECT")).select(
        F.try_variant_get("record", "$.contractId", "string").alias("contractId"),
        F.to_date("landed_at").alias("since"), "landed_at", "doc_id", "record").where("contractId <> ''")
    return _spans(parsed, "contractId", [F.desc("landed_at"), F.desc("doc_id")]).select("contractId", "since", "upto", "record")


def listing_spans(pages: DataFrame, limit: int = 100) -> DataFrame:
    """``contractId, since, upto, record``: every listing item and the days on which it was its contract's first.

    A page that was fetched again replaces its earlier fetch. A contract may be listed on several pages, so its days are cut
    wherever one of its items comes or goes, and each cut takes the first item there is.
    """
    pages = pages.where(F.col("page_limit") == limit).withColumn("since", F.to_date("fetched_at"))
    pages = _spans(pages, "page_file", [F.desc("fetched_at")])
    items = pages.select("page", "since", "upto", F.posexplode(page_items(F.col("body"))).alias("pos", "record"))
    items = items.withColumn("contractId", F.try_variant_get("record", "$.contractId", "string")).where("contractId <> ''")
    items = items.checkpoint()
    cuts = items.select("contractId", F.explode(F.array("since", "upto")).alias("cut")).distinct()
    cuts = cuts.withColumn("next", F.lead("cut").over(Window.partitionBy("contractId").orderBy("cut"))).where("next IS NOT NULL")
    there = cuts.join(items, "contractId").where("since <= cut AND cut < upto")
    first = Window.partitionBy("contractId", "cut").orderBy("page", "pos")
    there = there.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    return there.select("contractId", F.col("cut").alias("since"), F.col("next").alias("upto"), "record")


def listing_detail_drift(pages: DataFrame, docs: DataFrame, limit: int = 100) -> DataFrame:
    """Per day and path: contracts that have the path in listing and detail record, and those whose values differ.

    Every pair of versions that were current together adds to the counts on the day they meet and takes away on the
    day they part, so one pass gives all days, and running sums over these changes give each day's counts.
    """
    arrived = pages.select(F.to_date("fetched_at").alias("day")).union(docs.select(F.to_date("landed_at")))
    days = sorted(r.day for r in arrived.distinct().collect())  # one value per calendar day

    def paths(spans: DataFrame, side: str) -> DataFrame:
        keyed = spans.select(F.struct("contractId", "since", "upto").alias("key"), "record").checkpoint()
        return json_paths(keyed, "key", "record").select("key.contractId", "path", *[
            F.col(c).alias(f"{side}_{c.split('.')[-1]}") for c in ("key.since", "key.upto", "value")])

    both = paths(listing_spans(pages, limit), "l").join(paths(detail_spans(docs), "d"), ["contractId", "path"])
    met, parted = F.greatest("l_since", "d_since"), F.least("l_upto", "d_upto")
    differs = (F.col("l_value") != F.col("d_value")).cast("int")
    changes = both.where(met < parted).select("path", F.inline(F.array(
        F.struct(met.alias("day"), F.lit(1).alias("n"), differs.alias("different")),
        F.struct(parted.alias("day"), F.lit(-1).alias("n"), (-differs).alias("different")))))
    changes = changes.groupBy("path", "day").agg(F.sum("n").alias("n"), F.sum("different").alias("different"))
    # Days without a change of a path repeat its counts: one row per day and path, a small table beside the records.
    all_days = F.array(*map(F.lit, days)).cast("array<date>")
    grid = changes.select("path").distinct().select("path", F.explode(all_days).alias("day")).join(changes, ["path", "day"], "left")
    upto = Window.partitionBy("path").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = grid.select("day", "path", F.sum("n").over(upto).alias("n_compared"),
                         F.coalesce(F.sum("different").over(upto), F.lit(0)).alias("n_different")).where("n_compared > 0")
    return counts.select("*", (100.0 * F.col("n_different") / F.col("n_compared")).alias("pct_different"))
