-- Sessions by a 30-minute inactivity rule over valid events.
WITH e AS (
  SELECT event_id, device_id, "timestamp" FROM {{event_log_load}}
),
g AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", event_id)
),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY "timestamp"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM g
)
SELECT event_id, device_id, "timestamp", CAST(n AS INTEGER) AS session_number,
       min("timestamp") OVER (PARTITION BY device_id, n) AS session_start
FROM s
