-- Transitions between neighbouring events of a session, October to December 2025.
WITH e AS (
  SELECT * FROM {{_valid_rows}} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
n AS (
  SELECT hash(device_id, session_id, event_date) AS unit, event_name,
         lag(event_name) OVER w AS before, lead(event_name) OVER w AS after
  FROM e WHERE session_id IS NOT NULL AND event_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  WINDOW w AS (PARTITION BY device_id, session_id, event_date ORDER BY "timestamp", event_id)
),
t AS (
  SELECT unit, before AS from_event, event_name AS to_event FROM n
  UNION ALL SELECT unit, event_name, NULL FROM n WHERE after IS NULL
)
SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT unit) AS sessions,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM t GROUP BY from_event, to_event
