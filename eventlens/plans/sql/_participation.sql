-- Participation rows of exp_checkout_v2 in Q4 2025 with device and variant.
SELECT device_id, experiment_id, variant, "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS d
FROM app_events
WHERE event_name = 'experiment_participate' AND experiment_id = 'exp_checkout_v2'
  AND device_id IS NOT NULL AND variant IS NOT NULL AND "timestamp" IS NOT NULL
  AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
