"""DuckDB SQL over the cleaned call table (a view named clean) for summaries and findings that it can state."""

STATUS_DISTRIBUTION_SQL = """
SELECT call_status, count(*) AS calls, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean GROUP BY call_status ORDER BY calls DESC, call_status"""

MONTHLY_VOLUME_SQL = """
SELECT strftime(call_date, '%Y-%m') AS month, count(*) AS total,
       count(*) FILTER (call_status = 'Completed') AS completed,
       count(*) FILTER (call_status IS DISTINCT FROM 'Completed') AS not_completed
FROM clean GROUP BY 1 ORDER BY 1"""

MONTHLY_SUCCESS_RATE_SQL = """
WITH m AS (SELECT strftime(call_date, '%Y-%m') AS month, 100.0 * avg(is_success) AS success_pct FROM clean GROUP BY 1)
SELECT month, success_pct, avg(success_pct) OVER () AS mean_pct FROM m ORDER BY month"""

CITY_SUCCESS_RATE_SQL = """
SELECT city, count(*) AS total, avg(is_success) AS success_rate, avg(is_success) < 0.5 AS below_half
FROM clean GROUP BY city HAVING count(*) >= 300 ORDER BY success_rate, city"""

STATE_VOLUME_SQL = "SELECT state, count(*) AS calls FROM clean GROUP BY state ORDER BY calls DESC, state"

FLOW_SUMMARY_SQL = """
SELECT voicebot_flow, count(*) AS total, avg(duration_min) AS avg_duration_min, avg(is_success) AS success_rate
FROM clean GROUP BY voicebot_flow ORDER BY total DESC, voicebot_flow"""

LANGUAGE_SUMMARY_SQL = """
SELECT language, count(*) AS total, avg(is_success) AS success_rate
FROM clean GROUP BY language ORDER BY total DESC, language"""

WEEKEND_VS_WEEKDAY_SQL = """
SELECT avg(is_success) FILTER (dayofweek(call_date) IN (0, 6)) AS weekend_rate,
       avg(is_success) FILTER (dayofweek(call_date) NOT IN (0, 6)) AS weekday_rate,
       weekend_rate < weekday_rate AS weekend_lower
FROM clean"""

BEST_FLOW_SQL = """
SELECT voicebot_flow, avg(is_success) AS success_rate, count(*) AS total
FROM clean GROUP BY voicebot_flow ORDER BY success_rate DESC, voicebot_flow LIMIT 1"""

DOMINANT_LANGUAGE_SQL = """
SELECT language, count(*) AS calls, 100.0 * count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY language ORDER BY calls DESC, language LIMIT 1"""

FREQUENT_CUSTOMER_SHARE_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n FROM clean GROUP BY customer_id)
SELECT count(*) AS customers, count(*) FILTER (n > 3) AS frequent, frequent / customers AS share FROM c"""

COMPLETED_VS_FAILED_DURATION_SQL = """
SELECT avg(duration_min) FILTER (call_status = 'Completed') AS completed_min,
       avg(duration_min) FILTER (call_status = 'Failed') AS failed_min
FROM clean"""

OUTBOUND_VS_INBOUND_SQL = """
SELECT avg(is_success) FILTER (call_type = 'Outbound') AS outbound_rate,
       avg(is_success) FILTER (call_type = 'Inbound') AS inbound_rate,
       outbound_rate < inbound_rate AS outbound_lower
FROM clean"""

SIP_CODE_COUNT_SQL = "SELECT 503 AS sip_response_code, count(*) FILTER (sip_response_code = 503) AS calls FROM clean"
