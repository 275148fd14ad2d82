-- Rejected and re-delivered rows per arrival date and reason.
WITH r AS (
  SELECT received_at,
    CASE WHEN device_id IS NULL THEN 'null_device'
         WHEN "timestamp" IS NULL THEN 'null_timestamp'
         WHEN "timestamp" < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'old_clock'
         WHEN "timestamp" > received_at THEN 'future_timestamp'
         WHEN event_id IS NULL THEN 'null_event_id'
         WHEN event_name IS NULL THEN 'null_event_name' END AS reason
  FROM app_events
),
d AS (
  SELECT received_at, 'duplicate' AS reason FROM (
    SELECT received_at, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
    FROM {{_valid_rows}}) WHERE rn > 1
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, reason, count(*) AS rows
FROM (SELECT * FROM r WHERE reason IS NOT NULL UNION ALL SELECT * FROM d)
GROUP BY ALL
