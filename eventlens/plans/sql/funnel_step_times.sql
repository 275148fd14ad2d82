-- Step times per session unit.
SELECT device_id, session_id, date, t1 AS template_view_at, t2 AS editor_open_at,
       t3 AS export_tap_at, t4 AS purchase_at
FROM {{_funnel_times start=2025-10-01 end=2025-12-31 s1cond=TRUE}}
