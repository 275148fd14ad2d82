-- Participation rows of every experiment in Q4 2025 with all keys present.
SELECT device_id, experiment_id, variant, "timestamp"
FROM app_events
WHERE event_name = 'experiment_participate' AND experiment_id IS NOT NULL
  AND device_id IS NOT NULL AND variant IS NOT NULL AND "timestamp" IS NOT NULL
  AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
