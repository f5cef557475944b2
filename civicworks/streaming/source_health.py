"""Client-profile and relay-route health kept as keyed state over the attempt stream.

Each source's state holds its counters, last times and reason, the moment it turned
unhealthy and the last ``attempt_id`` applied. Repeated log lines are dropped by their
id before the update. Streaks depend on order, but not every attempt has to pass
through its source's state: a micro-batch is cut into chunks of consecutive attempts,
each chunk is summed up on its own, and the state takes the summaries in order. So the
busiest source spreads over as many tasks as any other rows. Micro-batches must arrive in
``attempt_id`` order (``runner.feed_in_order`` sees to that); a new attempt older than
the state fails the stream instead of being lost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civicworks.functions.classify import classify_response, error_reason
from civicworks.streaming import runner

# The keyed update ships to Python workers by value, so executors need numpy and
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEALTH_COLUMNS = (
    "successes bigint, failures bigint, current_streak bigint, last_success_ts timestamp, "
    "last_failure_ts timestamp, last_reason string, unhealthy_since timestamp"
)
STATE_SCHEMA = (
    "successes long, failures long, current_streak long, last_success_ts timestamp, last_failure_ts timestamp, "
    "last_reason string, unhealthy_since timestamp, last_attempt_id long"
)

SUMMARY_SCHEMA = (
    "first_id long, last_id long, successes long, failures long, leading long, trailing long, last_success_ts timestamp, "
    "last_failure_ts timestamp, last_reason string, fatal_id long, fatal_ts timestamp, worn_ids array<long>, "
    "worn_ts array<timestamp>"
)
# Attempts of consecutive ids that are summed up together.
CHUNK_IDS = 100_000

# Health policies. Clients: every non-success is a failure, not_supported is fatal at
# once, and eight failures in a streak with no success ever wear a client out.
# Routes: only exceptions count, a connection error is fatal at once, and a streak of
# two with no success ever wears a route out.
CLIENT_POLICY = {"failures": "non_success", "fatal_reason": "not_supported", "failure_limit": 8, "streak_limit": 8}
ROUTE_POLICY = {"failures": "exception", "fatal_reason": "connect", "failure_limit": 2, "streak_limit": 2}


def summaries(rows: pd.DataFrame, by: str, policy: dict) -> pd.DataFrame:
    """One row per source of a chunk: what its attempts, taken in order, do to a state that they meet.

    ``leading`` failures come before the chunk's first success and ``trailing`` ones after its last. A streak that
    reaches into the chunk goes on with the first and leaves it with the second. The first few leading failures keep
    their times, as one of them may be the one that wears the source out.
    """
    rows = rows.sort_values("attempt_id", kind="stable")
    rows["ok"] = rows["outcome"] == "success"
    rows["bad"] = ~rows["ok"] if policy["failures"] == "non_success" else rows["outcome"] == "exception"
    rows["label"] = rows["reason"].where(rows["outcome"] == "exception", rows["outcome"])
    enough = max(policy["failure_limit"], policy["streak_limit"])
    out = []
    for source, part in rows.groupby(by, sort=False):
        ok, bad = part["ok"].to_numpy(), part["bad"].to_numpy()
        passed = np.cumsum(ok)
        failed, leading = part[bad], part[bad & (passed == 0)]
        fatal, good = failed[failed["reason"] == policy["fatal_reason"]], part[ok]
        last = lambda frame, col: frame[col].iloc[-1] if len(frame) else None
        out.append({
            by: source, "first_id": part["attempt_id"].iloc[0], "last_id": part["attempt_id"].iloc[-1],
            "successes": len(good), "failures": len(failed), "leading": len(leading),
            "trailing": int((bad & (passed == passed[-1])).sum()), "last_success_ts": last(good, "ts"),
            "last_failure_ts": last(failed, "ts"), "last_reason": last(failed, "label"),
            "fatal_id": fatal["attempt_id"].iloc[0] if len(fatal) else -1, "fatal_ts": fatal["ts"].iloc[0] if len(fatal) else None,
            "worn_ids": leading["attempt_id"].head(enough).tolist(), "worn_ts": leading["ts"].head(enough).tolist(),
        })
    return pd.DataFrame(out, columns=[by, *[f.split()[0] for f in SUMMARY_SCHEMA.split(", ")]])


def _merge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, by: str, policy: dict) -> Iterator[pd.DataFrame]:
    if state.exists:
        s, f, streak, last_ok, last_bad, last_reason, since, last_id = state.get
    else:
        s, f, streak, last_ok, last_bad, last_reason, since, last_id = 0, 0, 0, None, None, None, None, -1
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    enough = max(policy["failure_limit"], policy["streak_limit"])
    for part in pd.concat(frames, ignore_index=True).sort_values("first_id").itertuples():
        if part.first_id <= last_id:
            raise ValueError(f"attempt {part.first_id} of {key[0]} arrived after attempt {last_id}: "
                             "feed the log in attempt_id order")
        if since is None:
            hits = [(part.fatal_id, part.fatal_ts)] if part.fatal_id >= 0 else []
            if s == 0 and f < enough <= f + part.leading:
                hits.append((part.worn_ids[enough - f - 1], part.worn_ts[enough - f - 1]))
            since = pd.Timestamp(min(hits)[1]) if hits else None
        streak = part.trailing if part.successes else streak + part.failures
        s, f, last_id = s + int(part.successes), f + int(part.failures), int(part.last_id)
        last_ok = part.last_success_ts if part.successes else last_ok
        last_bad, last_reason = (part.last_failure_ts, part.last_reason) if part.failures else (last_bad, last_reason)
    streak = int(streak)
    state.update((s, f, streak, last_ok, last_bad, last_reason, since, last_id))
    yield pd.DataFrame([{
        by: key[0], "successes": s, "failures": f, "current_streak": streak, "last_success_ts": last_ok,
        "last_failure_ts": last_bad, "last_reason": last_reason, "unhealthy_since": since,
    }])


def outcomes(attempts: DataFrame, by: str) -> DataFrame:
    """``by, attempt_id, ts, outcome, reason`` of the attempts that have a source (``client_id`` or ``route_id``).

    The response text is read here and goes no further.
    """
    return runner.event_time(attempts).where(F.col(by).isNotNull()).select(
        by, "attempt_id", "ts",
        classify_response(F.col("key"), F.col("status"), F.col("content_type"), F.col("body"),
                          F.col("error")).alias("outcome"),
        error_reason(F.col("error")).alias("reason"),
    )


def health_updates(classified: DataFrame, by: str, policy: dict, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Streaming health rows of the sources touched by each micro-batch of ``outcomes``."""
    chunks = classified.dropDuplicates(["attempt_id"]).groupBy(F.floor(F.col("attempt_id") / chunk_ids))
    parts = chunks.applyInPandas(lambda rows: summaries(rows, by, policy), f"{by} string, {SUMMARY_SCHEMA}")
    return parts.groupBy(by).applyInPandasWithState(
        lambda key, pdfs, state: _merge(key, pdfs, state, by, policy),
        f"{by} string, {HEALTH_COLUMNS}", STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run_health(classified: DataFrame, out_dir: str, checkpoint: str, by: str, policy: dict,
               processing_time: str | None = None, chunk_ids: int = CHUNK_IDS):
    updates = health_updates(classified, by, policy, chunk_ids)
    return runner.run(updates, lambda df, i: runner.write_batch(df, out_dir, i), checkpoint, "update",
                      processing_time)


def run_client_health(attempts: DataFrame, out_dir: str, checkpoint: str, processing_time: str | None = None):
    return run_health(outcomes(attempts, "client_id"), out_dir, checkpoint, "client_id", CLIENT_POLICY, processing_time)


def run_route_health(attempts: DataFrame, out_dir: str, checkpoint: str, processing_time: str | None = None):
    return run_health(outcomes(attempts, "route_id"), out_dir, checkpoint, "route_id", ROUTE_POLICY, processing_time)


def health(spark: SparkSession, out_dir: str, by: str) -> DataFrame:
    """Current health per source: its latest state row."""
    return runner.latest_rows(spark, out_dir, [by]).select(
        by, "successes", "failures", "current_streak", "last_success_ts", "last_failure_ts", "last_reason",
        "unhealthy_since")


def client_health(spark: SparkSession, out_dir: str) -> DataFrame:
    return health(spark, out_dir, "client_id")


def route_health(spark: SparkSession, out_dir: str) -> DataFrame:
    return health(spark, out_dir, "route_id")
