-- First and last active date per device and event name.
SELECT device_id, event_name, min(event_date) AS first_date, max(event_date) AS last_date
FROM {{_valid_rows}} GROUP BY device_id, event_name
