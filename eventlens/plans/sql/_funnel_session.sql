-- Session funnel rows with 0/1 step flags and the new/old label.
-- Parameters: start, end, s1cond.
SELECT u.device_id, u.session_id, u.date, u.platform, u.country_code,
       CASE WHEN i.device_id IS NULL THEN 'old' ELSE 'new' END AS new_old,
       CAST(u.t1 IS NOT NULL AS INTEGER) AS template_view,
       CAST(u.t2 IS NOT NULL AS INTEGER) AS editor_open,
       CAST(u.t3 IS NOT NULL AS INTEGER) AS export_tap,
       CAST(u.t4 IS NOT NULL AS INTEGER) AS purchase
FROM {{_funnel_times start=${start} end=${end} s1cond=${s1cond}}} u
LEFT JOIN {{_install_dates}} i ON i.device_id = u.device_id AND i.install_date = u.date
