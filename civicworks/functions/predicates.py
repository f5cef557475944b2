"""The shared notion of a *present* value.

A value is present when it is not null, not the empty string, not an empty list
and not numeric zero. White space counts as present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def present(col: Column | str, kind: str = "string") -> Column:
    """Null-safe "present" test; ``kind`` is ``string``, ``number`` or ``array``."""
    c = F.col(col) if isinstance(col, str) else col
    if kind == "string":
        return F.coalesce(c != F.lit(""), F.lit(False))
    if kind == "number":
        return F.coalesce(c != F.lit(0), F.lit(False))
    if kind == "array":
        return F.coalesce(F.size(c) > 0, F.lit(False))
    raise ValueError(f"unknown kind {kind!r}")


def present_or_null(col: Column | str) -> Column:
    """The string itself when present, else null (for grouping keys)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(present(c), c)


def is_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return F.coalesce(col.rlike(r"^[0-9]+$"), F.lit(False))


def year_order(col: Column) -> Column:
    """Integer value of an all-digit year text, else 0 (numeric year order)."""
    return F.when(is_digits(col), F.coalesce(col.try_cast("bigint"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
