"""Classifiers of logged fetch attempts and of quality-note codes, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicworks.functions.predicates import is_digits

OUTCOMES = ["success", "rate_limited", "block", "fail", "exception"]


def _has(text: Column, needle: str) -> Column:
    return F.coalesce(F.instr(text, needle) > 0, F.lit(False))


def classify_response(key: Column, status: Column, content_type: Column, body: Column, error: Column) -> Column:
    """Outcome of one attempt: success, rate_limited, block, fail or exception.

    An attempt that raised is an exception. Keys of only digits are listing pages,
    other keys are contract details; the two use different response rules, and the
    first rule that holds wins.
    """
    b = F.lower(F.coalesce(body, F.lit("")))
    ct = F.lower(F.coalesce(content_type, F.lit("")))
    is_json = _has(ct, "application/json")
    listing = (
        F.when(_has(b, "error 1015") | _has(b, "just a moment") | _has(b, "rate limited"), F.lit("block"))
        .when((status == 200) & is_json, F.lit("success"))
        .when(status.isin(403, 429), F.lit("rate_limited"))
        .otherwise(F.lit("fail"))
    )
    detail = (
        F.when(F.coalesce(status == 429, F.lit(False)) | _has(b, "error 1015") | _has(b, "you are being rate limited"),
               F.lit("rate_limited"))
        .when(status == 403, F.lit("rate_limited"))
        .when((status == 200) & is_json & ~_has(b, "just a moment"), F.lit("success"))
        .when(_has(F.coalesce(body, F.lit("")), "Just a moment"), F.lit("block"))
        .otherwise(F.lit("fail"))
    )
    return F.when(error.isNotNull(), F.lit("exception")).when(is_digits(key), listing).otherwise(detail)


def error_reason(error: Column) -> Column:
    """Priority reason of an exception text; null when the attempt did not raise."""
    e = F.lower(error)
    return (
        F.when(error.isNull(), F.lit(None).cast("string"))
        .when(_has(e, "not supported"), F.lit("not_supported"))
        .when(_has(e, "curl: (35)"), F.lit("curl_35"))
        .when(_has(e, "curl: (56)"), F.lit("curl_56"))
        .when(_has(e, "curl: (7)") | _has(e, "failed to connect"), F.lit("connect"))
        .when(_has(e, "timeout"), F.lit("timeout"))
        .otherwise(F.lit("exception"))
    )


def error_flags(error: Column) -> dict[str, Column]:
    """Independent flags of an exception text."""
    e = F.lower(error)
    return {
        "is_timeout": _has(e, "timeout"),
        "is_curl35": _has(e, "curl: (35)"),
        "is_curl56": _has(e, "curl: (56)"),
        "is_curl7": _has(e, "curl: (7)"),
    }
