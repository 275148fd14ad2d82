-- Devices first seen inside the range.
SELECT device_id, first_date AS action_date FROM {{first_seen}}
WHERE first_date >= DATE '2026-03-01'
