"""Detail documents: parse landed bodies, validate them and pick the current version.

A landed detail file holds ``{"data": <contract>}`` or the full response envelope
``{"status": .., "code": .., "data": <contract>}``. Bodies are parsed once, in the
map stage, with an explicit schema: the whole contract, or the fields that a job names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicworks import schemas

UNKNOWN_ID = "Unknown"

# JSON as its standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_COMPLETE = "_complete"


def parse_object(body: Column, fields: str = "") -> Column:
    """Parse a text that is one JSON object into a struct of ``fields`` and ``_complete``.

    The parser stops at the end of the first value and ignores what follows. So the text's last brace gets a member put
    before it: ``_complete`` is true only if that brace closes the outer object, and null for any other text.
    """
    text = F.rtrim(body, F.lit(" \t\r\n"))
    marked = F.concat(F.left(text, F.length(text) - 1), F.lit(f',"{_COMPLETE}":true}}'))
    schema = f"STRUCT<{fields}{', ' if fields else ''}{_COMPLETE}: BOOLEAN>"
    return F.from_json(F.when(text.endswith("}"), marked), schema, STRICT)


def is_json_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else."""
    return F.coalesce(parse_object(body)[_COMPLETE], body.rlike(r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*$"), F.lit(False))


def parse_contracts(docs: DataFrame, fields: str = schemas.CONTRACT_DDL) -> DataFrame:
    """One row per document whose body is a JSON object with a non-null object ``data``.

    Columns: ``doc_id``, ``landed_at``, ``path``, the envelope's ``env_status`` and
    ``env_code``, and the contract's ``fields`` at the top level. The contract id is kept as landed (possibly null).
    """
    env = parse_object(F.col("body"), schemas.envelope_fields(fields))
    parsed = docs.select(
        "doc_id", "landed_at", "path", env.getField("data").alias("data"),
        env.getField("status").alias("env_status"), env.getField("code").alias("env_code"),
        env.getField(_COMPLETE).alias(_COMPLETE),
    )
    return parsed.where(F.col("data").isNotNull() & F.col(_COMPLETE)).select(
        "doc_id", "landed_at", "path", "env_status", "env_code", "data.*")


def latest_per_key(df: DataFrame, key: Column | str, order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a window, so wide rows move once)."""
    k = F.col(key) if isinstance(key, str) else key
    w = Window.partitionBy(k).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_contracts(docs: DataFrame, fields: str = schemas.CONTRACT_DDL) -> DataFrame:
    """The current version of every contract, with the given fields (``contractId`` must be among them).

    Per ``contractId`` only the latest ``landed_at`` counts, ties going to the larger
    ``doc_id``. A document without an id reads ``Unknown`` and counts on its own, so
    those documents never collapse into one hot key.
    """
    contracts = parse_contracts(docs, fields)
    dedup_key = F.when(F.col("contractId").isNotNull(), F.concat(F.lit("i:"), F.col("contractId"))).otherwise(
        F.concat(F.lit("d:"), F.col("doc_id").cast("string"))
    )
    latest = latest_per_key(contracts, dedup_key, [F.col("landed_at").desc(), F.col("doc_id").desc()])
    return latest.withColumn("contractId", F.coalesce(F.col("contractId"), F.lit(UNKNOWN_ID)))


def current_by_id(docs: DataFrame) -> DataFrame:
    """Current contract per non-empty ``contractId`` (documents without an id are left out)."""
    contracts = parse_contracts(docs).where(F.coalesce(F.col("contractId") != "", F.lit(False)))
    return latest_per_key(contracts, "contractId", [F.col("landed_at").desc(), F.col("doc_id").desc()])


def document_status(docs: DataFrame) -> DataFrame:
    """Validate each landed document: adds ``reason`` and ``contract_id``.

    ``reason`` is null for a loadable document, else the first failing rule:
    ``unparsable`` (not JSON text or not an object), ``no_data`` (no object ``data``)
    or ``no_contract_id`` (``data.contractId`` absent, null, not a string or empty).
    """
    data = parse_object(F.col("body"), "data: STRUCT<contractId: STRING>")["data"]
    cid = F.col("_data.contractId")
    # The typed parse also gives numbers as text. A text with repeated member names has no variant form.
    id_shape = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col("body")), "$.data.contractId", "variant"))
    reason = (
        F.when(~is_json_object(F.col("body")), F.lit("unparsable"))
        .when(F.col("_data").isNull(), F.lit("no_data"))
        .when(F.coalesce(cid == "", F.lit(True)) | (F.coalesce(id_shape, F.lit("STRING")) != "STRING"),
              F.lit("no_contract_id"))
    )
    checked = docs.withColumn("_data", data).withColumn("reason", reason)
    return checked.withColumn("contract_id", F.when(F.col("reason").isNull(), cid)).drop("_data")


def read_json_files(spark, path: str, glob: str = "*.json") -> DataFrame:
    """Landed detail files read straight from a folder tree, one row per file, in the
    shape of the ``detail_docs`` table: ``doc_id, path, landed_at, body``.

    Each file is read whole (``wholetext``), so an indented document stays one value;
    ``landed_at`` is the file's modification time and ``doc_id`` a stable hash of its
    path (no global ordering). Folders are searched recursively.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("body"))
