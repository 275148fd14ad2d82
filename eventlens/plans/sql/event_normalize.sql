-- Scanned template views in the funnel's working columns.
SELECT device_id, platform, CAST(timezone('UTC', "timestamp") AS DATE) AS date, "timestamp",
       lower(country_code) AS country_code, session_id
FROM {{event_scan}}
