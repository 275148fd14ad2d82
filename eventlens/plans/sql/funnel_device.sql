-- Device grain: per device and day the unit with least t1, then NULL t2
-- first, then least t2, then least session id (NULL first).
WITH t AS (SELECT * FROM {{_funnel_times start=2025-10-01 end=2025-12-31 s1cond=TRUE}}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, date
      ORDER BY t1, t2 NULLS FIRST, session_id NULLS FIRST) AS rn
  FROM t
)
SELECT r.device_id, r.date, r.session_id, r.platform, r.country_code,
       CASE WHEN i.device_id IS NULL THEN 'old' ELSE 'new' END AS new_old,
       CAST(r.t1 IS NOT NULL AS INTEGER) AS template_view,
       CAST(r.t2 IS NOT NULL AS INTEGER) AS editor_open,
       CAST(r.t3 IS NOT NULL AS INTEGER) AS export_tap,
       CAST(r.t4 IS NOT NULL AS INTEGER) AS purchase
FROM ranked r LEFT JOIN {{_install_dates}} i
  ON i.device_id = r.device_id AND i.install_date = r.date
WHERE r.rn = 1
