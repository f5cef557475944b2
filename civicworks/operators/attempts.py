"""Fetch-attempt analytics: outcomes per key, run and source; source health; throttling.

Attempts are read with each ``attempt_id`` once (a repeated log line is a copy) and
ordered by ``(ts, attempt_id)`` within a group. Per-group state is computed with
aggregations where only the final state is needed, and with a two-level scan (time
chunks, then a carry between chunks) where every attempt needs its running state,
so a source or run that holds a large share of the log never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicworks.functions.classify import classify_response, error_flags, error_reason
from civicworks.functions.predicates import is_digits

DEFAULT_CHUNK_SECONDS = 600


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.dropDuplicates(["attempt_id"])


def classified(attempts: DataFrame) -> DataFrame:
    """Distinct attempts with ``outcome`` and exception ``reason`` instead of the response.

    The response is classified before repeated lines are dropped, so its text is never shuffled.
    """
    outcome = classify_response(F.col("key"), F.col("status"), F.col("content_type"), F.col("body"), F.col("error"))
    df = attempts.withColumn("outcome", outcome).withColumn("reason", error_reason(F.col("error")))
    return distinct_attempts(df.drop("body", "content_type", "error"))


def response_classification(attempts: DataFrame) -> DataFrame:
    return classified(attempts).select("attempt_id", "key", "outcome")


def error_classification(attempts: DataFrame) -> DataFrame:
    df = distinct_attempts(attempts.where(F.col("error").isNotNull()).select("attempt_id", "client_id", "error"))
    reason = error_reason(F.col("error"))
    flags = error_flags(F.col("error"))
    return df.select(
        "attempt_id", reason.alias("reason"),
        F.when(reason == "not_supported", F.col("client_id")).alias("subject"),
        *[c.alias(n) for n, c in flags.items()],
    )


def epoch_micros(col: Column) -> Column:
    """Microseconds since the epoch of a timestamp with or without time zone."""
    return F.unix_micros(col.cast("timestamp"))


def _pos() -> Column:
    return F.struct("ts", "attempt_id")


def final_outcomes(attempts: DataFrame) -> DataFrame:
    """One final result per key: success if any attempt succeeded, else the last outcome."""
    df = classified(attempts)
    agg = df.groupBy("key").agg(
        F.bool_or(F.col("outcome") == "success").alias("any_success"),
        F.max_by("outcome", _pos()).alias("last_outcome"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("outcome") == "block").alias("block_retries"),
        F.max_by("ts", _pos()).alias("last_ts"),
    )
    outcome = F.when(F.col("any_success"), F.lit("success")).otherwise(F.col("last_outcome"))
    return agg.select(
        "key", outcome.alias("outcome"), F.col("n_attempts").cast("bigint"), F.col("block_retries").cast("bigint"),
        (outcome != "success").alias("dropped"), "last_ts",
    )


def ledger_lines_for(outcomes: DataFrame) -> DataFrame:
    """The ledger each key's final outcome belongs to, and the line to append."""
    ok = F.col("outcome") == "success"
    page = is_digits(F.col("key"))
    ledger = (
        F.when(page & ok, "done_pages.txt").when(page, "failed_pages.txt")
        .when(ok, "success_ids.txt").otherwise("failed_ids.txt")
    )
    return outcomes.select("key", ledger.alias("ledger"), F.col("key").alias("line"))


def _outcome_counts(by: str) -> list[Column]:
    o, r = F.col("outcome"), F.col("reason")
    return [
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(o == x).alias(x) for x in ["success", "fail", "block", "rate_limited", "exception"]],
        *[F.count_if(r == x).alias(x) for x in ["connect", "timeout", "not_supported"]],
    ]


def outcomes_by(attempts: DataFrame, by: str) -> DataFrame:
    """Nine outcome counters per client or route, success % and a never-succeeded flag."""
    df = classified(attempts)
    if by == "route_id":
        df = df.where(F.col("route_id").isNotNull())
    agg = df.groupBy(by).agg(*_outcome_counts(by))
    counted = ["attempts", "success", "fail", "block", "rate_limited", "exception", "connect", "timeout", "not_supported"]
    base = F.col("success") + F.col("fail") + F.col("block") + F.col("exception")
    return agg.select(
        by, *[F.col(c).cast("bigint").alias(c) for c in counted],
        (F.col("success").cast("double") * 100.0 / F.greatest(base, F.lit(1))).alias("success_pct"),
        ((F.col("success") == 0) & (F.col("attempts") >= 2)).alias("never_succeeded"),
    )


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") * 100.0 / den).otherwise(F.lit(0.0))


def run_summary(attempts: DataFrame) -> DataFrame:
    """Per run: outcome and reason totals, keys, items and rates (0 on a zero base)."""
    df = classified(attempts)
    o, r = F.col("outcome"), F.col("reason")
    per_key = df.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(o == x).alias(x) for x in ["success", "rate_limited", "block", "fail", "exception"]],
        *[F.count_if(r == x).alias(x) for x in ["connect", "timeout", "curl_35", "curl_56", "not_supported"]],
        F.sum(F.when(o == "success", F.coalesce(F.col("n_items"), F.lit(0)))).alias("items"),
    )
    sums = ["attempts", "success", "rate_limited", "block", "fail", "exception",
            "connect", "timeout", "curl_35", "curl_56", "not_supported"]
    per_run = per_key.groupBy("run_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if(F.col("success") > 0).cast("bigint").alias("keys_succeeded"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.count_if(F.col("block") > 0).alias("keys_blocked"),
    )
    return per_run.select(
        "run_id", *sums, "keys", "keys_succeeded", "items",
        _rate(F.col("keys_succeeded"), F.col("keys")).alias("success_rate"),
        _rate(F.col("block"), F.col("attempts")).alias("block_rate"),
        F.when(F.col("keys_blocked") > 0, F.col("block").cast("double") / F.col("keys_blocked"))
        .otherwise(F.lit(0.0)).alias("block_retries_per_key"),
    )


def source_health(
    events: DataFrame, by: str, failure: Column, label: Column, immediate: Column, streak_limit: int,
) -> DataFrame:
    """Final health of each source from its ordered events, without a per-source sort.

    ``events`` carry ``ts``, ``attempt_id`` and ``outcome``; a success resets the
    streak, an event flagged by ``failure`` adds to failures and the streak, others
    change nothing (a source that only has those still gets its row). The source turns unhealthy for good at the first failure flagged
    ``immediate``, or at the ``streak_limit``-th failure when no success came before
    it (then failures and streak are both that number).
    """
    ev = events.select(
        by, "ts", "attempt_id", (F.col("outcome") == "success").alias("ok"), failure.alias("bad"),
        label.alias("label"), immediate.alias("now"),
    )
    pos = _pos()
    first = ev.groupBy(by).agg(
        F.count_if("ok").alias("successes"), F.count_if("bad").alias("failures"),
        F.max(F.when(F.col("ok"), pos)).alias("last_ok_pos"), F.min(F.when(F.col("ok"), pos)).alias("first_ok_pos"),
        F.max(F.when(F.col("ok"), F.col("ts"))).alias("last_success_ts"),
        F.max(F.when(F.col("bad"), F.col("ts"))).alias("last_failure_ts"),
        F.max_by(F.when(F.col("bad"), F.col("label")), F.when(F.col("bad"), pos)).alias("last_reason"),
        F.min(F.when(F.col("bad") & F.col("now"), pos)).alias("first_now_pos"),
    )
    # Failures after the last success make the current streak.
    streak = ev.where("bad").join(first.select(by, "last_ok_pos"), by).groupBy(by).agg(
        F.count_if(F.col("last_ok_pos").isNull() | (pos > F.col("last_ok_pos"))).alias("current_streak"))
    # The streak_limit-th failure, when no success precedes it (a bounded top-k per source).
    w = Window.partitionBy(by).orderBy("ts", "attempt_id")
    nth = (ev.where("bad").withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= streak_limit)
           .where(F.col("rn") == streak_limit).select(by, pos.alias("nth_pos")))
    out = first.join(streak, by, "left").join(nth, by, "left")
    streak_hit = F.when(
        F.col("nth_pos").isNotNull() & (F.col("first_ok_pos").isNull() | (F.col("first_ok_pos") > F.col("nth_pos"))),
        F.col("nth_pos"),
    )
    since = F.least(F.col("first_now_pos"), streak_hit)
    return out.select(
        by, F.col("successes").cast("bigint"), F.col("failures").cast("bigint"),
        F.coalesce(F.col("current_streak"), F.lit(0)).cast("bigint").alias("current_streak"),
        "last_success_ts", "last_failure_ts", "last_reason", since.getField("ts").alias("unhealthy_since"),
    )


def client_health(attempts: DataFrame, failure_limit: int = 8, streak_limit: int = 8) -> DataFrame:
    """Health of each client profile: every non-success counts; not_supported is fatal at once."""
    df = classified(attempts)
    label = F.when(F.col("outcome") == "exception", F.col("reason")).otherwise(F.col("outcome"))
    return source_health(df, "client_id", F.col("outcome") != "success", label,
                         F.coalesce(F.col("reason") == "not_supported", F.lit(False)),
                         max(failure_limit, streak_limit))


def route_health(attempts: DataFrame, streak_limit: int = 2) -> DataFrame:
    """Health of each relay route: only exceptions count; a connection error is fatal at once."""
    df = classified(attempts).where(F.col("route_id").isNotNull())
    return source_health(df, "route_id", F.col("outcome") == "exception", F.col("reason"),
                         F.coalesce(F.col("reason") == "connect", F.lit(False)), streak_limit)


def recent_errors(attempts: DataFrame, seconds: int = 30, limit: int = 3,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per routed attempt, the route's exceptions with ts in (ts - seconds, ts].

    The log is cut into (route, time chunk) partitions; the exceptions of the last
    ``seconds`` of each chunk are copied into the next chunk as context, so a range
    window inside each chunk sees everything it needs and no route funnels into one task.
    """
    assert chunk_seconds >= seconds
    df = classified(attempts).where(F.col("route_id").isNotNull())
    us = epoch_micros(F.col("ts"))
    chunk_us = chunk_seconds * 1_000_000
    base = df.select("attempt_id", "route_id", us.alias("us"), (F.col("outcome") == "exception").cast("int").alias("exc"))
    own = base.select("*", F.floor(F.col("us") / chunk_us).alias("chunk"), F.lit(False).alias("context"))
    tail = base.where((F.col("exc") == 1) & ((F.col("us") % chunk_us) >= chunk_us - seconds * 1_000_000)).select(
        "*", (F.floor(F.col("us") / chunk_us) + 1).alias("chunk"), F.lit(True).alias("context"))
    rows = own.unionByName(tail)
    w = Window.partitionBy("route_id", "chunk").orderBy("us").rangeBetween(-(seconds * 1_000_000 - 1), 0)
    counted = rows.withColumn("n_recent", F.sum("exc").over(w)).where(~F.col("context"))
    return counted.select("attempt_id", "route_id", F.col("n_recent").cast("bigint"),
                          (F.col("n_recent") <= limit).alias("healthy"))


def throttle_latch(attempts: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per attempt, whether direct fetching in its run is throttled after it.

    A direct rate-limited attempt sets the latch, a direct success clears it. The
    running state is a prefix scan in two levels: the last signal of each (run, time
    chunk), carried forward over the run's chunks, then a running scan inside each chunk.
    """
    df = classified(attempts)
    direct = F.col("route_id").isNull()
    signal = F.when(direct & (F.col("outcome") == "rate_limited"), F.lit(True)).when(
        direct & (F.col("outcome") == "success"), F.lit(False))
    chunk_us = chunk_seconds * 1_000_000
    ev = df.select("attempt_id", "run_id", "ts", signal.alias("signal"),
                   F.floor(epoch_micros(F.col("ts")) / chunk_us).alias("chunk"))
    pos = _pos()
    per_chunk = ev.groupBy("run_id", "chunk").agg(
        F.max_by(F.when(F.col("signal").isNotNull(), F.col("signal")), F.when(F.col("signal").isNotNull(), pos)).alias("sig"),
        F.max_by(F.when(F.col("signal"), F.col("ts")), F.when(F.col("signal"), pos)).alias("set_ts"),
    )
    before = Window.partitionBy("run_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        "run_id", "chunk", F.last("sig", ignorenulls=True).over(before).alias("carry_sig"),
        F.last("set_ts", ignorenulls=True).over(before).alias("carry_set_ts"),
    )
    running = Window.partitionBy("run_id", "chunk").orderBy("ts", "attempt_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = ev.join(carry, ["run_id", "chunk"], "left").select(
        "attempt_id", "run_id",
        F.coalesce(F.last("signal", ignorenulls=True).over(running), F.col("carry_sig"), F.lit(False)).alias("throttled"),
        F.coalesce(F.last(F.when(F.col("signal"), F.col("ts")), ignorenulls=True).over(running),
                   F.col("carry_set_ts")).alias("last_throttled_at"),
    )
    return scanned
