-- First exposure date per device and variant from tags.
SELECT device_id, experiment_id, variant, min(d) AS exp_date
FROM {{_tags}} WHERE experiment_id = 'exp_checkout_v2'
GROUP BY device_id, experiment_id, variant
