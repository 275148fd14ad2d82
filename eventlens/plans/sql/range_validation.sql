-- Each range with its status and strictly parsed days.
WITH p AS (
  SELECT *,
    CASE WHEN length(start_date) = 10 AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS sd,
    CASE WHEN length(end_date) = 10 AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS ed
  FROM date_ranges
)
SELECT range_id, device_id, label,
  CASE WHEN start_date IS NULL THEN 'null_start' WHEN end_date IS NULL THEN 'null_end'
       WHEN sd IS NULL THEN 'bad_start' WHEN ed IS NULL THEN 'bad_end'
       WHEN ed < sd THEN 'reversed' ELSE 'ok' END AS status,
  sd AS start_day, ed AS end_day
FROM p
