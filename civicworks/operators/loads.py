"""Incremental-load tracking: work lists, reconciliation, quarantine and the store upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicworks.sources.documents import document_status, is_json_object, parse_object
from civicworks.sources.ledgers import keys_of, ledger_pages


def done_pages(lines: DataFrame, pages: DataFrame, limit: int = 100) -> DataFrame:
    """Pages already fetched at ``limit``: the page ledger united with landed page files of that size."""
    landed = pages.where(F.col("page_limit") == limit).select("page")
    return ledger_pages(lines).unionByName(landed).distinct()


def pending_pages(
    spark: SparkSession, lines: DataFrame, pages: DataFrame, limit: int = 100,
    total: int | None = None, start: int = 1, end: int | None = None,
) -> DataFrame:
    """Pages ``start..end`` that are not done yet; ``end`` defaults to ``ceil(total / limit)``.

    ``total`` defaults to ``limit`` times the largest landed page of that size. The range
    is generated distributed (``spark.range``) and anti-joined with the done pages.
    """
    if end is None:
        if total is None:
            top = pages.where(F.col("page_limit") == limit).agg(F.max("page")).first()[0]
            total = (top or 0) * limit
        end = -(-total // limit)
    if end < start:
        return spark.range(0).select(F.col("id").alias("page"))
    wanted = spark.range(start, end + 1).select(F.col("id").alias("page"))
    return wanted.join(done_pages(lines, pages, limit), "page", "left_anti")


def pending_ids(listed: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed ids split into 'skipped' (already in the success ledger) and 'pending'."""
    done = keys_of(lines, "success_ids.txt").select(F.col("key").alias("contractId"), F.lit(True).alias("done"))
    ids = listed.select("contractId").where(F.coalesce(F.col("contractId") != "", F.lit(False))).distinct()
    return ids.join(done, "contractId", "left").select(
        "contractId", F.when(F.col("done"), "skipped").otherwise("pending").alias("state"))


def landed_files(docs: DataFrame) -> DataFrame:
    """Every landed file with the key taken from its name (one trailing '.json' removed)."""
    name = F.substring_index(F.col("path"), "/", -1)
    return docs.select("doc_id", "path", name.alias("file_name"),
                       F.regexp_replace(name, r"\.json$", "").alias("key"))


def reconcile(lines: DataFrame, docs: DataFrame, sample: int = 100) -> DataFrame:
    """One row comparing the success ledger with the landed files.

    Counts come from a full outer join on the id; the id lists are the first
    ``sample`` ids in code-point order, taken with a bounded top-k, never by
    collecting every missing id into one group.
    """
    ledger = keys_of(lines, "success_ids.txt").select(F.col("key").alias("id"), F.lit(True).alias("in_ledger"))
    files = landed_files(docs).select(F.col("key").alias("id")).distinct().withColumn("in_files", F.lit(True))
    both = ledger.join(files, "id", "full")
    in_l = F.coalesce(F.col("in_ledger"), F.lit(False))
    in_f = F.coalesce(F.col("in_files"), F.lit(False))

    def first_ids(cond):
        head = both.where(cond).select("id").orderBy("id").limit(sample)
        return head.select(F.array_sort(F.collect_list("id"))).scalar()

    counts = both.agg(
        F.count_if(in_l).cast("bigint").alias("ledger_total"), F.count_if(in_f).cast("bigint").alias("files_total"),
        F.count_if(in_l & in_f).cast("bigint").alias("matched"), F.count_if(in_l & ~in_f).cast("bigint").alias("missing"),
        F.count_if(~in_l & in_f).cast("bigint").alias("extra"),
    )
    return counts.select(
        "*",
        (F.col("matched").cast("double") * 100.0 / F.greatest(F.col("ledger_total"), F.lit(1))).alias("completion_pct"),
        F.coalesce(first_ids(in_l & ~in_f), F.array().cast("array<string>")).alias("missing_ids"),
        F.coalesce(first_ids(~in_l & in_f), F.array().cast("array<string>")).alias("extra_ids"),
    )


def quarantine(docs: DataFrame) -> DataFrame:
    """Documents that cannot be loaded, with the first failing rule as ``reason``."""
    return document_status(docs).where(F.col("reason").isNotNull()).select("doc_id", "path", "reason", "body")


def upsert_store(store: DataFrame, docs: DataFrame) -> DataFrame:
    """Merge landed documents into the key-value store; the latest valid document wins.

    Store rows and valid documents are unioned and ranked per ``contract_id`` in one
    shuffle: any valid document beats the stored row, and among documents the latest
    ``landed_at`` (then the larger ``doc_id``) wins. Invalid documents replace nothing.
    Returns ``contract_id, json, source, doc_id, seq``; ``seq`` stays unique (stored
    rows keep theirs, new rows follow the largest stored one).
    """
    valid = document_status(docs).where(F.col("reason").isNull())
    incoming = valid.select(
        "contract_id", F.col("body").alias("json"), F.lit("incoming").alias("source"), "doc_id", "landed_at",
        F.lit(None).cast("bigint").alias("old_seq"), F.lit(1).alias("prio"),
    )
    stored = store.select(
        "contract_id", "json", F.lit("store").alias("source"), F.lit(None).cast("bigint").alias("doc_id"),
        F.lit(None).cast(valid.schema["landed_at"].dataType).alias("landed_at"), F.col("seq").alias("old_seq"), F.lit(0).alias("prio"),
    ).where(F.col("contract_id").isNotNull())
    both = stored.unionByName(incoming)
    w = Window.partitionBy("contract_id").orderBy(F.col("prio").desc(), F.col("landed_at").desc_nulls_last(),
                                                  F.col("doc_id").desc_nulls_last())
    winners = both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    max_seq = store.select(F.max("seq")).scalar()
    min_doc = docs.select(F.min("doc_id")).scalar()
    seq = F.coalesce(F.col("old_seq"), F.coalesce(max_seq, F.lit(0)) + 1 + F.col("doc_id") - F.coalesce(min_doc, F.lit(0)))
    return winners.select("contract_id", "json", "source", "doc_id", seq.alias("seq"))


def load_report(listed: DataFrame, lines: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """What a load did to every id that is listed, a success ledger key or in the store, and what to do next.

    ``listed`` has ``contractId``; ``old`` and ``new`` are the store before and after the load, ``new`` with the ``source``
    of each row. ``change`` is ``inserted``, ``replaced``, ``same`` (the winning document was already stored), ``kept`` or
    ``absent``. ``next_step`` is ``fetch`` for listed ids that the ledger lacks, ``refetch`` for ledger keys without a usable
    entry, an object with an object ``data``, and else ``none``. Texts are compared by their hashes, so none is moved.
    """
    ids = listed.select(F.col("contractId").alias("contract_id")).where("contract_id <> ''").distinct()
    keys = keys_of(lines, "success_ids.txt").select(F.col("key").alias("contract_id"))
    data = parse_object(F.col("json"), "data: STRUCT<contractId: STRING>")["data"]
    after = new.select("contract_id", "source", F.sha2("json", 256).alias("now"), (is_json_object(F.col("json")) & data.isNotNull()).alias("usable"))
    before = old.select("contract_id", F.sha2("json", 256).alias("was")).where("contract_id IS NOT NULL")
    rows = ids.withColumn("listed", F.lit(True)).join(keys.withColumn("in_ledger", F.lit(True)), "contract_id", "full")
    rows = rows.join(after, "contract_id", "full").join(before, "contract_id", "left")
    found = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("listed", "in_ledger", "usable")}
    change = (
        F.when(F.col("source").isNull(), "absent").when(F.col("source") == "store", "kept").when(F.col("was").isNull(), "inserted")
        .when(F.col("was") == F.col("now"), "same").otherwise("replaced")
    )
    step = F.when(found["listed"] & ~found["in_ledger"], "fetch").when(found["in_ledger"] & ~found["usable"], "refetch").otherwise("none")
    return rows.select("contract_id", found["listed"].alias("listed"), found["in_ledger"].alias("in_ledger"), change.alias("change"), step.alias("next_step"))


def verify_archives(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Whether the archives hold each landed document unchanged: ``doc_id, path, state, archive``.

    ``state`` is ``archived`` if a member of the document's path has exactly its bytes, ``differs`` if only the name is
    there, and else ``missing``. ``archive`` is the smallest name of an archive with an equal member. Only digests of the
    texts meet, never the texts.
    """
    packed = members.where("member IS NOT NULL").groupBy(F.col("member").alias("path"), F.sha2("content", 256).alias("digest"))
    packed = packed.agg(F.min("archive").alias("archive"))
    landed = docs.select("doc_id", "path", F.sha2(F.encode("body", "UTF-8"), 256).alias("digest"))
    named = packed.select("path").distinct().withColumn("named", F.lit(True))
    state = F.when(F.col("archive").isNotNull(), "archived").when(F.col("named"), "differs").otherwise("missing")
    return landed.join(packed, ["path", "digest"], "left").join(named, "path", "left").select("doc_id", "path", state.alias("state"), "archive")
