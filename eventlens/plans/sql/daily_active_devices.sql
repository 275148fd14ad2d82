-- Distinct devices per day and platform, by each event's first received copy.
SELECT event_date, platform, count(DISTINCT device_id) AS devices
FROM (
  SELECT DISTINCT ON (event_id) event_date, platform, device_id
  FROM {{_valid_rows}}
  ORDER BY event_id, received_at, event_date, platform NULLS FIRST
)
GROUP BY event_date, platform
