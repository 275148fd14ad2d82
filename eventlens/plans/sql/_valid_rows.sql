-- Rows the event store accepts, copies included, with their UTC event date.
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM app_events
WHERE event_id IS NOT NULL AND event_name IS NOT NULL AND device_id IS NOT NULL
  AND "timestamp" IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
  AND "timestamp" <= received_at
