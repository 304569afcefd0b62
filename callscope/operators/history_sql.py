"""Reference SQL (DuckDB dialect) for customer history, versions of calls and model health, used to test them."""

from __future__ import annotations

CUSTOMER_HISTORY_FEATURES_SQL = """
WITH calls AS (
  SELECT *, CAST(call_date || ' ' || call_time AS TIMESTAMP) AS call_start,
         created_at AT TIME ZONE 'UTC' AS landed, row_number() OVER () AS id
  FROM (SELECT DISTINCT * FROM call_records)
),
known AS (
  SELECT c.id, count(*) AS known_calls,
         count(*) FILTER (WHERE k.call_status = 'Completed') AS known_completed,
         count(*) FILTER (WHERE k.call_status IN ('Failed', 'Dropped')) AS known_failed,
         count(*) FILTER (WHERE k.call_start >= c.call_start - INTERVAL 7 DAY) AS calls_7d,
         max({'s': k.call_start, 'c': k.call_id, 't': k.call_status}) AS last
  FROM calls c JOIN calls k ON k.customer_id = c.customer_id AND k.landed < c.call_start
  GROUP BY c.id
)
SELECT call_id, call_start, CASE WHEN call_status = 'Completed' THEN 1 ELSE 0 END AS label,
       coalesce(known_calls, 0) AS known_calls, coalesce(known_completed, 0) AS known_completed,
       coalesce(known_failed, 0) AS known_failed, coalesce(calls_7d, 0) AS calls_7d,
       epoch(call_start - last.s) / 3600 AS hours_since_last, last.t AS last_status
FROM calls LEFT JOIN known USING (id)
"""

MONITOR_MODELS_SQL = """
WITH dates AS (SELECT call_id, left(min(call_date), 7) AS month FROM call_records GROUP BY call_id),
scored AS (SELECT s.*, coalesce(month, 'unknown') AS month FROM call_scores s LEFT JOIN dates USING (call_id)),
figures AS (
  SELECT model, month, count(*) AS calls, avg(label) AS success_rate, avg(score) AS mean_score,
         avg((score - label) * (score - label)) AS brier
  FROM scored GROUP BY ALL
),
counts AS (
  SELECT model, month, score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY ALL
),
areas AS (
  SELECT a.model, a.month,
         sum(a.pos * b.neg * CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
           / nullif(CAST(sum(a.pos * b.neg) AS DOUBLE), 0) AS roc_auc
  FROM counts a JOIN counts b ON a.model = b.model AND a.month = b.month GROUP BY ALL
),
places AS (SELECT DISTINCT model, score AS place FROM scored),
shares AS (
  SELECT p.model, c.month, p.place, sum(CASE WHEN c.score <= p.place THEN pos + neg ELSE 0 END) / sum(pos + neg) AS share
  FROM places p JOIN counts c ON c.model = p.model GROUP BY ALL
),
overall AS (
  SELECT p.model, p.place, sum(CASE WHEN c.score <= p.place THEN pos + neg ELSE 0 END) / sum(pos + neg) AS share
  FROM places p JOIN counts c ON c.model = p.model GROUP BY ALL
),
drifts AS (
  SELECT s.model, s.month, max(abs(s.share - o.share)) AS drift
  FROM shares s JOIN overall o ON o.model = s.model AND o.place = s.place GROUP BY ALL
)
SELECT model, month, calls, success_rate, mean_score, brier, roc_auc, drift
FROM figures JOIN areas USING (model, month) JOIN drifts USING (model, month)
ORDER BY model, month
"""

CALL_VERSION_HISTORY_SQL = """
WITH deliveries AS (SELECT * FROM call_records UNION SELECT * FROM call_amendments),
decided AS (
  SELECT *, {'a': customer_id, 'b': call_date, 'c': call_time, 'd': call_duration, 'e': call_status, 'f': sip_response_code,
             'g': city, 'h': state, 'i': agent_id, 'j': voicebot_flow, 'k': call_type, 'l': language, 'm': call_disposition} AS content
  FROM deliveries
  WHERE call_id NOT IN (SELECT call_id FROM deliveries GROUP BY call_id, created_at HAVING count(*) > 1)
),
opened AS (
  SELECT * FROM decided
  WINDOW w AS (PARTITION BY call_id ORDER BY created_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
)
SELECT call_id, customer_id, call_date, call_time, call_duration, call_status, sip_response_code, city, state,
       agent_id, voicebot_flow, call_type, language, call_disposition,
       row_number() OVER w AS version, created_at AS valid_from, lead(created_at) OVER w AS valid_to
FROM opened
WINDOW w AS (PARTITION BY call_id ORDER BY created_at)
"""
