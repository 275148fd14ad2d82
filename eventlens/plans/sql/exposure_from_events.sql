-- First exposure date per device and variant.
SELECT device_id, experiment_id, variant, min(d) AS exp_date
FROM {{_participation}} GROUP BY device_id, experiment_id, variant
