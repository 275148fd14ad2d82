-- Per device range and day: that device's events that day.
WITH d AS (
  SELECT device_id, event_date, count(DISTINCT event_id) AS n FROM {{_valid_rows}} GROUP BY ALL
)
SELECT s.range_id, s.device_id, s.day, coalesce(d.n, 0) > 0 AS active,
       CAST(coalesce(d.n, 0) AS BIGINT) AS events
FROM {{date_spine}} s LEFT JOIN d ON d.device_id = s.device_id AND d.event_date = s.day
WHERE s.device_id IS NOT NULL
