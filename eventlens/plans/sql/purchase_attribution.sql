-- Purchases of October to December 2025 by the last and the first source of the seven days before.
WITH e AS (
  SELECT * FROM {{_valid_rows}} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
t AS (
  SELECT device_id, event_id, "timestamp" AS at, params ->> '$.source' AS source FROM e
  WHERE event_name IN ('app_open', 'push_open')
    AND CASE WHEN json_valid(params) THEN json_type(params, '$.source') = 'VARCHAR' END AND params ->> '$.source' <> ''
),
p AS (
  SELECT e.event_id, any_value(event_date) AS event_date, any_value(value) AS value,
         arg_max(t.source, (t.at, t.event_id)) AS last_source, arg_min(t.source, (t.at, t.event_id)) AS first_source
  FROM e LEFT JOIN t ON t.device_id = e.device_id AND t.at BETWEEN e."timestamp" - INTERVAL 168 HOUR AND e."timestamp"
  WHERE event_name = 'purchase' AND isfinite(value) AND value > 0 AND event_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  GROUP BY e.event_id
),
c AS (
  SELECT event_date, last_source AS source, 1 AS l, value AS lv, 0 AS f, 0.0 AS fv FROM p
  UNION ALL SELECT event_date, first_source, 0, 0.0, 1, value FROM p
)
SELECT event_date, source, CAST(sum(l) AS BIGINT) AS last_purchases, sum(lv) AS last_revenue,
       CAST(sum(f) AS BIGINT) AS first_purchases, sum(fv) AS first_revenue
FROM c GROUP BY event_date, source
