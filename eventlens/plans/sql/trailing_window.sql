-- Event rows dated 2026-01-23 to 2026-01-30.
SELECT * FROM app_events
WHERE "timestamp" IS NOT NULL
  AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2026-01-23' AND DATE '2026-01-30'
