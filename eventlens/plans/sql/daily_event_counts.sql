-- Distinct events and devices per day and event name.
SELECT event_date, event_name, count(DISTINCT event_id) AS events,
       count(DISTINCT device_id) AS devices
FROM {{_valid_rows}} GROUP BY event_date, event_name
