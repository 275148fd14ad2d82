-- Distinct app_open days inside the range.
SELECT device_id, event_date FROM {{_retention_days}}
WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-30'
