-- Undated device-variant pairs.
SELECT DISTINCT device_id, variant FROM {{_participation}}
