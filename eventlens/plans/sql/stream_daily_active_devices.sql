-- The stream-maintained table equals the batch daily active devices.
SELECT * FROM {{daily_active_devices}}
