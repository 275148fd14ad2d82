-- Main-app first-install cohorts in Q4 2025 and their activity 1, 7, 30 days later.
WITH c AS (
  SELECT device_id, install_date FROM {{install_registry_merge}}
  WHERE app = 'com.example.editor' AND install_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
),
a AS (SELECT DISTINCT device_id, event_date FROM {{_valid_rows}})
SELECT c.install_date, count(*) AS devices,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.device_id = c.device_id AND a.event_date = c.install_date + 1)) AS d1,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.device_id = c.device_id AND a.event_date = c.install_date + 7)) AS d7,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.device_id = c.device_id AND a.event_date = c.install_date + 30)) AS d30
FROM c GROUP BY c.install_date
