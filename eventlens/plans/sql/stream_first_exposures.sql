-- First exposure date per device, experiment and variant over all valid rows.
SELECT device_id, experiment_id, variant, min(event_date) AS exp_date
FROM {{_valid_rows}}
WHERE event_name = 'experiment_participate' AND experiment_id IS NOT NULL AND variant IS NOT NULL
GROUP BY device_id, experiment_id, variant
