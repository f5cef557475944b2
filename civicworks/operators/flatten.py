"""Nested records of any schema as one wide table."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def _walk(value: Column, kind: DataType, name: str, separator: str) -> Iterator[tuple[str, Column, DataType]]:
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from _walk(value.getField(field.name), field.dataType, f"{name}{separator}{field.name}", separator)
    else:
        yield name, value, kind


def flatten_struct(records: DataFrame, separator: str = "_", lists_as_json: bool = True) -> DataFrame:
    """One column for every value that the records hold outside of lists, in the order of the schema.

    Names are joined level by level with ``separator``. Lists, and maps, are written as JSON text or kept as they are.
    Where two names come out equal but for case, the later ones get a number, as in ``a_b_2``. A null record has null
    in all of its columns.
    """
    used, columns = set(), []
    for field in records.schema.fields:
        for name, value, kind in _walk(F.col(f"`{field.name.replace('`', '``')}`"), field.dataType, field.name, separator):
            if lists_as_json and isinstance(kind, (ArrayType, MapType, VariantType)):
                value = F.to_json(value, {"ignoreNullFields": "false"})
            unique, n = name, 1
            while unique.lower() in used:
                n += 1
                unique = f"{name}{separator}{n}"
            used.add(unique.lower())
            columns.append(value.alias(unique))
    return records.select(columns)


def typed_records(records: DataFrame, value: str = "record") -> DataFrame:
    """Turn the VARIANT column ``value``, JSON objects of any shape, into a struct of all fields that occur.

    One pass over the records finds the fields and the narrowest type that holds all values of each.
    """
    found = records.select(F.schema_of_variant_agg(value)).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return records.select(*[c for c in records.columns if c != value])
    kind = found.replace("OBJECT<", "STRUCT<").replace(": VOID", ": STRING").replace("<VOID>", "<STRING>")
    return records.withColumn(value, F.try_variant_get(value, "$", kind))
