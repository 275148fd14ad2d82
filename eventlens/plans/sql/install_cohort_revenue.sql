-- Cumulative purchase revenue 0 to 90 days after install, per install month.
WITH c AS (
  SELECT device_id, install_date, CAST(date_trunc('month', install_date) AS DATE) AS m FROM {{install_registry_merge}}
  WHERE app = 'com.example.editor' AND install_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
),
b AS (
  SELECT c.m, c.device_id, p.event_date - c.install_date AS k, p.value
  FROM c JOIN {{event_log_load}} p ON p.device_id = c.device_id AND p.event_date >= c.install_date
  WHERE p.event_name = 'purchase' AND isfinite(p.value) AND p.value > 0
),
g AS (SELECT m, count(*) AS devices FROM c GROUP BY m),
o AS (SELECT CAST(unnest(range(91)) AS INTEGER) AS k)
SELECT g.m AS install_month, o.k AS day_offset, g.devices, count(DISTINCT b.device_id) AS buyers,
       coalesce(sum(b.value), 0.0) AS revenue, coalesce(sum(b.value), 0.0) / g.devices AS revenue_per_device
FROM g CROSS JOIN o LEFT JOIN b ON b.m = g.m AND b.k <= o.k
GROUP BY g.m, o.k, g.devices
