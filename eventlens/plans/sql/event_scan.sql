-- Template views with UTC date in Q4 2025.
SELECT * FROM app_events
WHERE event_name = 'template_view' AND "timestamp" IS NOT NULL
  AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
