"""Reference SQL (DuckDB dialect) for the call reports, used to test them.

Each constant states what one report returns, over a table `call_records`
holding the raw log.  The SQL works on exact integers for every rounded
value, so it is an independent check of the Spark rounding.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Distinct raw rows with a typed date and a numeric duration.
CALLS_CTE = f"""
calls AS (
  SELECT * EXCLUDE (call_date),
         CAST(call_date AS DATE) AS call_date,
         CASE WHEN regexp_full_match(trim(call_duration), '{_NUMBER}')
              THEN TRY_CAST(trim(call_duration) AS DOUBLE) END AS duration
  FROM (SELECT DISTINCT * FROM call_records)
)"""


def _pct(part: str, whole: str) -> str:
    """100 * part / whole, half up, 2 decimals, on integers."""
    return f"CAST((CAST({part} AS HUGEINT) * 20000 + CAST({whole} AS HUGEINT)) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 100"


def _mean(scale: int = 1) -> str:
    """Mean duration, half up, on integers (micro-seconds of duration)."""
    a = "CAST(SUM(CAST(duration AS DECIMAL(24,6)) * 1000000) AS HUGEINT)"
    b = "CAST(COUNT(duration) AS HUGEINT) * 1000000"
    s = 10**scale
    return (
        f"CASE WHEN COUNT(duration) = 0 THEN NULL ELSE sign({a}) * CAST((abs({a}) * {2 * s} + {b}) // (2 * {b}) AS DOUBLE) / {s} END"
    )


PEAK_HOURS_SQL = f"""
WITH {CALLS_CTE},
g AS (
  SELECT CAST(substr(call_time, 1, 2) AS INTEGER) AS hour_of_day, COUNT(*) AS total_calls,
         COUNT(*) FILTER (WHERE call_status = 'Completed') AS completed,
         COUNT(*) FILTER (WHERE call_status = 'Failed') AS failed,
         {_mean()} AS avg_duration_sec
  FROM calls GROUP BY 1)
SELECT hour_of_day, total_calls, {_pct('total_calls', '(SELECT SUM(total_calls) FROM g)')} AS pct_of_day,
       completed, failed, avg_duration_sec
FROM g ORDER BY total_calls DESC, hour_of_day
"""

DAILY_VOLUME_SQL = f"""
WITH {CALLS_CTE}
SELECT call_date, dayname(call_date) AS day_name, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_status = 'Completed') AS completed,
       COUNT(*) FILTER (WHERE call_status = 'Failed') AS failed,
       {_mean()} AS avg_duration
FROM calls
WHERE call_date >= (SELECT MAX(call_date) FROM calls) - INTERVAL 90 DAY
GROUP BY call_date ORDER BY call_date
"""

DURATION_BY_STATUS_FLOW_SQL = f"""
WITH {CALLS_CTE}
SELECT call_status, voicebot_flow, COUNT(*) AS total_calls, {_mean()} AS avg_sec,
       CAST(round(MIN(CAST(duration AS DECIMAL(24,6))), 1) AS DOUBLE) AS min_sec,
       CAST(round(MAX(CAST(duration AS DECIMAL(24,6))), 1) AS DOUBLE) AS max_sec,
       round(stddev_pop(duration), 1) AS std_dev
FROM calls WHERE duration IS NOT NULL
GROUP BY call_status, voicebot_flow
ORDER BY CASE call_status WHEN 'Completed' THEN 1 WHEN 'Failed' THEN 2 WHEN 'Dropped' THEN 3
                          WHEN 'Transferred' THEN 4 WHEN 'Voicemail' THEN 5 ELSE 6 END,
         call_status, avg_sec DESC, voicebot_flow NULLS FIRST
"""

REPEAT_CALLERS_SQL = f"""
WITH {CALLS_CTE}
SELECT customer_id, COUNT(*) AS total_calls, COUNT(DISTINCT call_date) AS unique_days,
       MIN(call_date) AS first_call, MAX(call_date) AS last_call,
       CAST(date_diff('day', MIN(call_date), MAX(call_date)) AS INTEGER) AS customer_lifespan_days,
       {_mean()} AS avg_duration,
       COUNT(*) FILTER (WHERE call_status = 'Completed') AS resolved_calls,
       COUNT(DISTINCT voicebot_flow) AS flows_used
FROM calls GROUP BY customer_id HAVING COUNT(*) > 3
ORDER BY total_calls DESC, customer_id LIMIT 50
"""

FAILURE_BREAKDOWN_SQL = f"""
WITH {CALLS_CTE},
g AS (
  SELECT sip_response_code, call_disposition, call_type, city, COUNT(*) AS failed_calls
  FROM calls WHERE call_status = 'Failed' GROUP BY ALL)
SELECT *, {_pct('failed_calls', '(SELECT SUM(failed_calls) FROM g)')} AS pct
FROM g ORDER BY failed_calls DESC, sip_response_code NULLS FIRST, call_disposition NULLS FIRST,
                call_type NULLS FIRST, city NULLS FIRST
LIMIT 20
"""

CITY_REPORT_SQL = f"""
WITH {CALLS_CTE},
g AS (
  SELECT city, state, COUNT(*) AS total_calls,
         COUNT(*) FILTER (WHERE call_status = 'Completed') AS completed,
         COUNT(*) FILTER (WHERE call_status = 'Failed') AS failed,
         {_mean()} AS avg_duration_sec, COUNT(DISTINCT customer_id) AS unique_customers
  FROM calls GROUP BY city, state)
SELECT city, state, total_calls, {_pct('total_calls', '(SELECT SUM(total_calls) FROM g)')} AS share_pct,
       completed, failed, {_pct('failed', 'total_calls')} AS failure_rate_pct, avg_duration_sec, unique_customers
FROM g ORDER BY total_calls DESC, city, state
"""

MONTHLY_REPORT_SQL = f"""
WITH {CALLS_CTE},
g AS (
  SELECT strftime(call_date, '%Y-%m') AS month, COUNT(*) AS total_calls,
         COUNT(*) FILTER (WHERE call_status = 'Completed') AS completed,
         COUNT(*) FILTER (WHERE call_status = 'Failed') AS failed,
         COUNT(*) FILTER (WHERE call_status = 'Dropped') AS dropped,
         COUNT(*) FILTER (WHERE call_status = 'Transferred') AS transferred,
         {_mean()} AS avg_duration_sec,
         COUNT(DISTINCT customer_id) AS unique_callers, COUNT(DISTINCT agent_id) AS agents_active
  FROM calls GROUP BY 1)
SELECT month, total_calls, completed, failed, dropped, transferred,
       {_pct('completed', 'total_calls')} AS success_rate_pct, avg_duration_sec, unique_callers, agents_active
FROM g ORDER BY month
"""

FLOW_REPORT_SQL = f"""
WITH {CALLS_CTE},
g AS (
  SELECT voicebot_flow, COUNT(*) AS total_calls, {_mean()} AS avg_sec,
         COUNT(*) FILTER (WHERE call_status = 'Completed') AS completed,
         COUNT(*) FILTER (WHERE call_disposition = 'Self_Served') AS self_served,
         COUNT(*) FILTER (WHERE call_disposition = 'Escalated_to_Agent') AS escalated
  FROM calls WHERE voicebot_flow IS NOT NULL GROUP BY voicebot_flow)
SELECT voicebot_flow, total_calls, avg_sec, completed, {_pct('completed', 'total_calls')} AS completion_rate,
       self_served, escalated
FROM g ORDER BY total_calls DESC, voicebot_flow
"""

AGENT_REPORT_SQL = f"""
WITH {CALLS_CTE},
g AS (
  SELECT agent_id, COUNT(*) AS total_handled, {_mean()} AS avg_sec,
         COUNT(*) FILTER (WHERE call_status = 'Completed') AS ok,
         COUNT(DISTINCT customer_id) AS unique_customers, COUNT(DISTINCT call_date) AS active_days
  FROM calls WHERE agent_id <> 'NO_AGENT' GROUP BY agent_id)
SELECT agent_id, total_handled, avg_sec, {_pct('ok', 'total_handled')} AS success_rate, unique_customers, active_days
FROM g ORDER BY total_handled DESC, agent_id LIMIT 20
"""

LANGUAGE_REPORT_SQL = f"""
WITH {CALLS_CTE},
g AS (
  SELECT language, COUNT(*) AS total_calls, {_mean()} AS avg_duration,
         COUNT(*) FILTER (WHERE call_status = 'Completed') AS ok
  FROM calls WHERE language IS NOT NULL GROUP BY language)
SELECT language, total_calls, {_pct('total_calls', '(SELECT SUM(total_calls) FROM g)')} AS share_pct,
       avg_duration, {_pct('ok', 'total_calls')} AS success_rate
FROM g ORDER BY total_calls DESC, language
"""

WEEKDAY_REPORT_SQL = f"""
WITH {CALLS_CTE},
g AS (
  SELECT CAST(dayofweek(call_date) + 1 AS INTEGER) AS dow_num, dayname(call_date) AS day_name, COUNT(*) AS total_calls,
         {_mean()} AS avg_duration, COUNT(*) FILTER (WHERE call_status = 'Completed') AS ok
  FROM calls GROUP BY 1, 2)
SELECT dow_num, day_name, total_calls, avg_duration, {_pct('ok', 'total_calls')} AS success_rate
FROM g ORDER BY dow_num
"""

SIP_CODE_REPORT_SQL = f"""
WITH {CALLS_CTE},
g AS (SELECT sip_response_code, COUNT(*) AS occurrences FROM calls GROUP BY 1)
SELECT sip_response_code,
       CASE sip_response_code WHEN 200 THEN 'OK / Success' WHEN 302 THEN 'Redirect'
            WHEN 408 THEN 'Request Timeout' WHEN 480 THEN 'Temporarily Unavailable'
            WHEN 486 THEN 'Busy Here' WHEN 487 THEN 'Request Terminated'
            WHEN 500 THEN 'Server Internal Error' WHEN 503 THEN 'Service Unavailable' ELSE 'Other' END AS description,
       occurrences, {_pct('occurrences', '(SELECT SUM(occurrences) FROM g)')} AS pct
FROM g ORDER BY occurrences DESC, sip_response_code
"""

VALIDATE_CALLS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM call_records)
SELECT * FROM (
  SELECT 'not_null' AS rule, 'call_id' AS column_name, COUNT(*) FILTER (WHERE call_id IS NULL) AS violations FROM d
  UNION ALL SELECT 'unique_key', 'call_id', (SELECT COUNT(*) FROM (SELECT call_id FROM d GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'enum', 'call_status', COUNT(*) FILTER (WHERE call_status NOT IN ('Completed','Failed','Dropped','Transferred','Voicemail')) FROM d
  UNION ALL SELECT 'enum', 'call_type', COUNT(*) FILTER (WHERE call_type NOT IN ('Inbound','Outbound','Callback')) FROM d
  UNION ALL SELECT 'max_length', 'voicebot_flow', COUNT(*) FILTER (WHERE length(voicebot_flow) > 50) FROM d
  UNION ALL SELECT 'integer', 'call_duration', COUNT(*) FILTER (WHERE call_duration IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(call_duration), '{_NUMBER}')
      AND TRY_CAST(trim(call_duration) AS DOUBLE) = floor(TRY_CAST(trim(call_duration) AS DOUBLE)), false)) FROM d
)
"""

# Report name to its reference SQL.
REPORT_SQL = {
    "peak_hours": PEAK_HOURS_SQL,
    "daily_volume": DAILY_VOLUME_SQL,
    "duration_by_status_flow": DURATION_BY_STATUS_FLOW_SQL,
    "repeat_callers": REPEAT_CALLERS_SQL,
    "failure_breakdown": FAILURE_BREAKDOWN_SQL,
    "city_report": CITY_REPORT_SQL,
    "monthly_report": MONTHLY_REPORT_SQL,
    "flow_report": FLOW_REPORT_SQL,
    "agent_report": AGENT_REPORT_SQL,
    "language_report": LANGUAGE_REPORT_SQL,
    "weekday_report": WEEKDAY_REPORT_SQL,
    "sip_code_report": SIP_CODE_REPORT_SQL,
}
