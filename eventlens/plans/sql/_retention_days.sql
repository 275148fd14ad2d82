-- Distinct app_open days per device from the look-back start to the end.
SELECT DISTINCT device_id, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM app_events
WHERE event_name = 'app_open' AND device_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2025-09-02' AND DATE '2026-04-30'
