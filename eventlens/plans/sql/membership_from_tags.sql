-- Undated pairs from tags whose name matches exp_s%.
SELECT DISTINCT device_id, variant FROM {{_tags}} WHERE experiment_id LIKE 'exp_s%'
