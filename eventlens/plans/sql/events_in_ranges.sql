-- Days of devices inside their ranges of a label, and their other days, one row per device and day first.
WITH d AS (
  SELECT DISTINCT r.device_id, lower(r.label) AS label, CAST(s.day AS DATE) AS day
  FROM {{range_validation}} r, LATERAL (SELECT unnest(generate_series(r.start_day, r.end_day, INTERVAL 1 DAY)) AS day) s
  WHERE r.status = 'ok' AND r.device_id IS NOT NULL AND s.day BETWEEN DATE '2025-09-01' AND DATE '2026-04-30'
),
k AS (SELECT DISTINCT device_id, label FROM d),
a AS (
  SELECT device_id, event_date AS day, coalesce(sum(value) FILTER (WHERE event_name = 'purchase' AND isfinite(value) AND value > 0), 0.0) AS revenue
  FROM {{event_log_load}} WHERE event_date BETWEEN DATE '2025-09-01' AND DATE '2026-04-30' GROUP BY ALL
),
n AS (SELECT label, count(DISTINCT device_id) AS devices, count(*) AS days_in FROM d GROUP BY label),
s AS (
  SELECT k.label, count(d.day) AS active_in, count(*) - count(d.day) AS active_out,
         sum(a.revenue) FILTER (WHERE d.day IS NOT NULL) AS revenue_in, sum(a.revenue) FILTER (WHERE d.day IS NULL) AS revenue_out
  FROM k JOIN a ON a.device_id = k.device_id
  LEFT JOIN d ON d.device_id = k.device_id AND d.label IS NOT DISTINCT FROM k.label AND d.day = a.day
  GROUP BY k.label
)
SELECT n.label, n.devices, n.days_in, 242 * n.devices - n.days_in AS days_out, coalesce(s.active_in, 0) AS active_in,
       coalesce(s.active_out, 0) AS active_out, coalesce(s.revenue_in, 0.0) AS revenue_in, coalesce(s.revenue_out, 0.0) AS revenue_out
FROM n LEFT JOIN s ON s.label IS NOT DISTINCT FROM n.label
