"""Reference SQL (DuckDB dialect) for the attempt-log jobs, written the direct way:
per-source running windows over the whole ordered log."""

CLASSIFIED = """
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id) AS dup FROM fetch_attempts) WHERE dup = 1),
c AS (
  SELECT *,
    CASE
      WHEN error IS NOT NULL THEN 'exception'
      WHEN regexp_full_match(key, '[0-9]+') THEN CASE
        WHEN contains(lower(coalesce(body, '')), 'error 1015') OR contains(lower(coalesce(body, '')), 'just a moment')
             OR contains(lower(coalesce(body, '')), 'rate limited') THEN 'block'
        WHEN status = 200 AND contains(lower(coalesce(content_type, '')), 'application/json') THEN 'success'
        WHEN status IN (403, 429) THEN 'rate_limited'
        ELSE 'fail' END
      ELSE CASE
        WHEN status = 429 OR contains(lower(coalesce(body, '')), 'error 1015')
             OR contains(lower(coalesce(body, '')), 'you are being rate limited') THEN 'rate_limited'
        WHEN status = 403 THEN 'rate_limited'
        WHEN status = 200 AND contains(lower(coalesce(content_type, '')), 'application/json')
             AND NOT contains(lower(coalesce(body, '')), 'just a moment') THEN 'success'
        WHEN contains(coalesce(body, ''), 'Just a moment') THEN 'block'
        ELSE 'fail' END
    END AS outcome,
    CASE
      WHEN error IS NULL THEN NULL
      WHEN contains(lower(error), 'not supported') THEN 'not_supported'
      WHEN contains(lower(error), 'curl: (35)') THEN 'curl_35'
      WHEN contains(lower(error), 'curl: (56)') THEN 'curl_56'
      WHEN contains(lower(error), 'curl: (7)') OR contains(lower(error), 'failed to connect') THEN 'connect'
      WHEN contains(lower(error), 'timeout') THEN 'timeout'
      ELSE 'exception'
    END AS reason
  FROM a
)
"""

RESPONSE_CLASSIFICATION = CLASSIFIED + "SELECT attempt_id, key, outcome FROM c"

ERROR_CLASSIFICATION = CLASSIFIED + """
SELECT attempt_id, reason, CASE WHEN reason = 'not_supported' THEN client_id END AS subject,
  contains(lower(error), 'timeout') AS is_timeout, contains(lower(error), 'curl: (35)') AS is_curl35,
  contains(lower(error), 'curl: (56)') AS is_curl56, contains(lower(error), 'curl: (7)') AS is_curl7
FROM c WHERE error IS NOT NULL
"""

FINAL_OUTCOMES = CLASSIFIED + """
, k AS (SELECT key, bool_or(outcome = 'success') AS ok, arg_max(outcome, (ts, attempt_id)) AS last_outcome,
        count(*) AS n_attempts, count(*) FILTER (WHERE outcome = 'block') AS block_retries,
        arg_max(ts, (ts, attempt_id)) AS last_ts FROM c GROUP BY key)
SELECT key, CASE WHEN ok THEN 'success' ELSE last_outcome END AS outcome, n_attempts, block_retries,
       NOT ok AND last_outcome <> 'success' AS dropped, last_ts FROM k
"""


def _outcomes_by(by: str, where: str) -> str:
    return CLASSIFIED + f"""
, g AS (SELECT {by}, count(*) AS attempts,
   count(*) FILTER (WHERE outcome = 'success') AS success, count(*) FILTER (WHERE outcome = 'fail') AS fail,
   count(*) FILTER (WHERE outcome = 'block') AS block, count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited,
   count(*) FILTER (WHERE outcome = 'exception') AS exception, count(*) FILTER (WHERE reason = 'connect') AS connect,
   count(*) FILTER (WHERE reason = 'timeout') AS timeout, count(*) FILTER (WHERE reason = 'not_supported') AS not_supported
   FROM c {where} GROUP BY {by})
SELECT *, 100.0 * success / greatest(success + fail + block + exception, 1) AS success_pct,
       success = 0 AND attempts >= 2 AS never_succeeded FROM g
"""


OUTCOMES_BY_CLIENT = _outcomes_by("client_id", "")
OUTCOMES_BY_ROUTE = _outcomes_by("route_id", "WHERE route_id IS NOT NULL")

RUN_SUMMARY = CLASSIFIED + """
, r AS (SELECT run_id, count(*) AS attempts,
   count(*) FILTER (WHERE outcome = 'success') AS success, count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited,
   count(*) FILTER (WHERE outcome = 'block') AS block, count(*) FILTER (WHERE outcome = 'fail') AS fail,
   count(*) FILTER (WHERE outcome = 'exception') AS exception, count(*) FILTER (WHERE reason = 'connect') AS connect,
   count(*) FILTER (WHERE reason = 'timeout') AS timeout, count(*) FILTER (WHERE reason = 'curl_35') AS curl_35,
   count(*) FILTER (WHERE reason = 'curl_56') AS curl_56, count(*) FILTER (WHERE reason = 'not_supported') AS not_supported,
   count(DISTINCT key) AS keys, count(DISTINCT key) FILTER (WHERE outcome = 'success') AS keys_succeeded,
   coalesce(sum(coalesce(n_items, 0)) FILTER (WHERE outcome = 'success'), 0) AS items,
   count(DISTINCT key) FILTER (WHERE outcome = 'block') AS keys_blocked
   FROM c GROUP BY run_id)
SELECT run_id, attempts, success, rate_limited, block, fail, exception, connect, timeout, curl_35, curl_56, not_supported,
  keys, keys_succeeded, CAST(items AS BIGINT) AS items,
  CASE WHEN keys > 0 THEN 100.0 * keys_succeeded / keys ELSE 0.0 END AS success_rate,
  CASE WHEN attempts > 0 THEN 100.0 * block / attempts ELSE 0.0 END AS block_rate,
  CASE WHEN keys_blocked > 0 THEN block / keys_blocked ELSE 0.0 END AS block_retries_per_key
FROM r
"""


def _health(by: str, where: str, bad: str, label: str, now: str, limit: int) -> str:
    return CLASSIFIED + f"""
, e AS (SELECT {by}, ts, attempt_id, outcome = 'success' AS ok, {bad} AS bad, {label} AS label, {now} AS now
        FROM c WHERE {where})
, s AS (SELECT *,
   sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER w AS successes,
   sum(CASE WHEN bad THEN 1 ELSE 0 END) OVER w AS failures,
   sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER w AS grp
   FROM e WINDOW w AS (PARTITION BY {by} ORDER BY ts, attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
, t AS (SELECT *, sum(CASE WHEN bad THEN 1 ELSE 0 END) OVER (PARTITION BY {by}, grp ORDER BY ts, attempt_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak FROM s)
SELECT {by},
  arg_max(successes, (ts, attempt_id)) AS successes, arg_max(failures, (ts, attempt_id)) AS failures,
  arg_max(streak, (ts, attempt_id)) AS current_streak,
  max(ts) FILTER (WHERE ok) AS last_success_ts, max(ts) FILTER (WHERE bad) AS last_failure_ts,
  arg_max(label, (ts, attempt_id)) FILTER (WHERE bad) AS last_reason,
  min(ts) FILTER (WHERE (bad AND now) OR (successes = 0 AND failures >= {limit} AND streak >= {limit})) AS unhealthy_since
FROM t GROUP BY {by}
"""


CLIENT_HEALTH = _health("client_id", "TRUE", "outcome <> 'success'",
                        "CASE WHEN outcome = 'exception' THEN reason ELSE outcome END",
                        "coalesce(reason = 'not_supported', FALSE)", 8)
ROUTE_HEALTH = _health("route_id", "route_id IS NOT NULL", "outcome = 'exception'", "reason",
                       "coalesce(reason = 'connect', FALSE)", 2)

RECENT_ERROR_COUNTS = CLASSIFIED + """
SELECT a.attempt_id, a.route_id,
  (SELECT count(*) FROM c x WHERE x.route_id = a.route_id AND x.outcome = 'exception'
     AND x.ts > a.ts - INTERVAL 30 SECOND AND x.ts <= a.ts) AS n_recent,
  (SELECT count(*) FROM c x WHERE x.route_id = a.route_id AND x.outcome = 'exception'
     AND x.ts > a.ts - INTERVAL 30 SECOND AND x.ts <= a.ts) <= 3 AS healthy
FROM c a WHERE a.route_id IS NOT NULL
"""

THROTTLE_LATCH = CLASSIFIED + """
, s AS (SELECT attempt_id, run_id, ts,
   CASE WHEN route_id IS NULL AND outcome = 'rate_limited' THEN TRUE
        WHEN route_id IS NULL AND outcome = 'success' THEN FALSE END AS sig FROM c)
SELECT attempt_id, run_id,
  coalesce(last_value(sig IGNORE NULLS) OVER w, FALSE) AS throttled,
  last_value(CASE WHEN sig THEN ts END IGNORE NULLS) OVER w AS last_throttled_at
FROM s WINDOW w AS (PARTITION BY run_id ORDER BY ts, attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
