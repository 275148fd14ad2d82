-- Distinct (device, UTC install date) of the main app.
SELECT DISTINCT device_id, CAST(timezone('UTC', "timestamp") AS DATE) AS install_date
FROM installs
WHERE app = 'com.example.editor' AND device_id IS NOT NULL AND "timestamp" IS NOT NULL
