"""Reference SQL (DuckDB dialect) for three operational reports, used to test them.

Each reads a table `call_records` holding the raw log.  Cleaning keeps every
distinct row and changes neither customer, status, call type nor start, so
these reports over the cleaned table equal the same questions asked of the
distinct raw rows.  Comparisons and rounding work on integers.
"""

from __future__ import annotations

FAILURE_SPIKES_SQL = """
WITH hours AS (
  SELECT CAST(call_date AS DATE) AS call_date,
         hour(try_strptime(call_date || ' ' || call_time, '%Y-%m-%d %H:%M:%S')) AS hour,
         count(*) AS calls,
         count(*) FILTER (WHERE call_status = 'Failed') AS failed
  FROM (SELECT DISTINCT * FROM call_records)
  GROUP BY ALL
),
known AS (SELECT * FROM hours WHERE hour IS NOT NULL),
prior AS (
  SELECT x.call_date, x.hour, x.calls, x.failed,
         sum(y.calls) AS base_calls, sum(y.failed) AS base_failed
  FROM known x
  JOIN known y
    ON y.hour = x.hour AND date_diff('day', y.call_date, x.call_date) BETWEEN 1 AND 7
  GROUP BY ALL
)
SELECT call_date, hour, calls, failed,
       CAST((CAST(failed AS HUGEINT) * 20000 + calls) // (2 * CAST(calls AS HUGEINT)) AS DOUBLE) / 10000
         AS failure_rate,
       CAST((CAST(base_failed AS HUGEINT) * 20000 + base_calls) // (2 * CAST(base_calls AS HUGEINT)) AS DOUBLE) / 10000
         AS trailing_rate,
       base_calls AS trailing_calls
FROM prior
WHERE calls >= 10 AND base_calls > 0
  AND CAST(failed AS HUGEINT) * base_calls > 2 * CAST(base_failed AS HUGEINT) * calls
ORDER BY call_date, hour
"""

# First-call resolution over the same distinct rows: the month comes from the
# call's start, the flow takes the cleaning's fill (the commonest flow, the
# smallest on ties), and a call is followed when the same customer has another
# call 1 to 86,400 seconds later.
FIRST_CALL_RESOLUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM call_records),
flow_mode AS (
  SELECT voicebot_flow AS m FROM d WHERE voicebot_flow IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, voicebot_flow LIMIT 1
),
c AS (
  SELECT customer_id, call_status,
         strftime(try_strptime(call_date || ' ' || call_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month,
         coalesce(voicebot_flow, (SELECT m FROM flow_mode)) AS voicebot_flow,
         CAST(epoch(try_strptime(call_date || ' ' || call_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS t
  FROM d
),
f AS (
  SELECT *,
         CASE WHEN t IS NOT NULL AND customer_id IS NOT NULL THEN
           count(t) OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 86400 FOLLOWING) > 0
         END AS followed
  FROM c
)
SELECT month, voicebot_flow,
       count(*) AS completed_calls,
       count(*) FILTER (WHERE NOT followed) AS resolved_calls,
       count(*) FILTER (WHERE followed) AS followed_calls,
       CASE WHEN count(followed) > 0 THEN
         CAST((CAST(count(*) FILTER (WHERE NOT followed) AS HUGEINT) * 20000 + count(followed))
              // (2 * CAST(count(followed) AS HUGEINT)) AS DOUBLE) / 100
       END AS fcr_rate
FROM f
WHERE call_status = 'Completed'
GROUP BY ALL
ORDER BY month, voicebot_flow
"""

# Failed-call recovery over the same distinct rows: a failed or dropped call is
# followed by a callback (call type Callback) or by a completed call of the
# same customer 1 to 86,400 seconds later.
FAILED_CALL_RECOVERY_SQL = """
WITH c AS (
  SELECT customer_id, call_status, call_type,
         strftime(try_strptime(call_date || ' ' || call_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month,
         CAST(epoch(try_strptime(call_date || ' ' || call_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS t
  FROM (SELECT DISTINCT * FROM call_records)
),
f AS (
  SELECT *,
         CASE WHEN t IS NOT NULL AND customer_id IS NOT NULL THEN
           count(t) FILTER (WHERE call_type = 'Callback')
             OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 86400 FOLLOWING) > 0
         END AS callback,
         CASE WHEN t IS NOT NULL AND customer_id IS NOT NULL THEN
           count(t) FILTER (WHERE call_status = 'Completed')
             OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 86400 FOLLOWING) > 0
         END AS recovered
  FROM c
)
SELECT month, call_status,
       count(*) AS calls,
       count(*) FILTER (WHERE callback) AS callback_calls,
       CASE WHEN count(callback) > 0 THEN
         CAST((CAST(count(*) FILTER (WHERE callback) AS HUGEINT) * 20000 + count(callback))
              // (2 * CAST(count(callback) AS HUGEINT)) AS DOUBLE) / 100
       END AS callback_rate,
       count(*) FILTER (WHERE recovered) AS recovered_calls,
       CASE WHEN count(recovered) > 0 THEN
         CAST((CAST(count(*) FILTER (WHERE recovered) AS HUGEINT) * 20000 + count(recovered))
              // (2 * CAST(count(recovered) AS HUGEINT)) AS DOUBLE) / 100
       END AS recovery_rate
FROM f
WHERE call_status IN ('Failed', 'Dropped')
GROUP BY ALL
ORDER BY month, call_status
"""
