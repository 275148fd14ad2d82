-- Install rows with device, app and time present.
SELECT * FROM installs
WHERE device_id IS NOT NULL AND app IS NOT NULL AND "timestamp" IS NOT NULL
