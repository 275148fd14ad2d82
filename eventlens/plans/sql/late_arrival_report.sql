-- Per event date: events, those first received over a day late, worst delay.
WITH f AS (
  SELECT event_id, min(event_date) AS event_date,
         CAST(floor((epoch_us(min(received_at)) - epoch_us(min("timestamp"))) / 1000000) AS BIGINT) AS delay
  FROM {{_valid_rows}} GROUP BY event_id
)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE delay > 86400) AS late_events,
       max(delay) AS max_delay_seconds
FROM f GROUP BY event_date
