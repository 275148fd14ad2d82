-- First app_open day in the look-back range.
SELECT device_id, min(event_date) AS first_date FROM {{_retention_days}} GROUP BY device_id
