-- One row per day of each valid range.
SELECT v.range_id, v.device_id, v.label, CAST(g.day AS DATE) AS day
FROM {{range_validation}} v,
     generate_series(v.start_day, v.end_day, INTERVAL 1 DAY) AS g(day)
WHERE v.status = 'ok'
