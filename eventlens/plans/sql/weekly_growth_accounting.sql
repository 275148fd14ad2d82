-- Devices per week that are new, stayed, came back or left.
WITH a AS (SELECT DISTINCT device_id, CAST(date_trunc('week', event_date) AS DATE) AS w FROM {{_valid_rows}}),
f AS (
  SELECT a.w, a.w = min(a.w) OVER (PARTITION BY a.device_id) AS is_first,
         b.w IS NOT NULL AS came, c.w IS NOT NULL AS stays
  FROM a LEFT JOIN a b ON b.device_id = a.device_id AND b.w = a.w - 7
  LEFT JOIN a c ON c.device_id = a.device_id AND c.w = a.w + 7
),
weeks AS (SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS w FROM a)
SELECT weeks.w AS week_start,
  (SELECT count(*) FROM f WHERE f.w = weeks.w AND is_first) AS new_devices,
  (SELECT count(*) FROM f WHERE f.w = weeks.w AND came) AS retained_devices,
  (SELECT count(*) FROM f WHERE f.w = weeks.w AND NOT came AND NOT is_first) AS resurrected_devices,
  (SELECT count(*) FROM f WHERE f.w = weeks.w - 7 AND NOT stays) AS churned_devices
FROM weeks
