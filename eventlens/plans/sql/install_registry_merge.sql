-- One row per device and app with first and last install and record count.
SELECT device_id, app, min("timestamp") AS first_install, max("timestamp") AS last_install,
       CAST(timezone('UTC', min("timestamp")) AS DATE) AS install_date,
       count(DISTINCT install_id) AS installs
FROM {{_installs_clean}} GROUP BY device_id, app
