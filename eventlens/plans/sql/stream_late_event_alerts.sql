-- Events whose first valid copy arrived over a day after it happened.
WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
    FROM {{_valid_rows}}) WHERE rn = 1
)
SELECT event_id, event_name, device_id, event_date, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS delay_seconds
FROM f
WHERE floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000) > 86400
