-- Sorted return offsets per returning cohort device.
SELECT device_id, action_date, action_name, list_sort(list(retain_date)) AS retain_days
FROM {{retention_rows}} WHERE retain_date > 0 GROUP BY device_id, action_date, action_name
