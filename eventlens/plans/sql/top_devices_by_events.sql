-- The 20 devices with the most distinct events.
SELECT CAST(row_number() OVER (ORDER BY events DESC, device_id) AS INTEGER) AS rank, device_id, events
FROM (SELECT device_id, count(DISTINCT event_id) AS events FROM {{_valid_rows}} GROUP BY device_id)
QUALIFY rank <= 20
