-- Per valid device range: active days, events, first and last active day.
SELECT v.range_id, v.device_id,
       count(DISTINCT e.event_date) AS active_days, count(DISTINCT e.event_id) AS events,
       min(e.event_date) AS first_active, max(e.event_date) AS last_active
FROM {{range_validation}} v
LEFT JOIN {{_valid_rows}} e ON e.device_id = v.device_id
  AND e.event_date BETWEEN v.start_day AND v.end_day
WHERE v.status = 'ok' AND v.device_id IS NOT NULL
GROUP BY v.range_id, v.device_id
