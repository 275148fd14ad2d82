-- Session units by date and the app version of their first template view.
WITH u AS (SELECT * FROM {{_funnel_times start=2025-10-01 end=2025-12-31 s1cond=TRUE}}),
v AS (
  SELECT u.device_id, u.session_id, u.date, u.t1, u.t2, u.t3, u.t4,
         min(struct_pack(known := e.app_version IS NOT NULL, v := e.app_version)).v AS app_version
  FROM u JOIN app_events e ON e.event_name = 'template_view' AND e.device_id = u.device_id
    AND e.session_id IS NOT DISTINCT FROM u.session_id AND e."timestamp" = u.t1
    AND e.platform IS NOT DISTINCT FROM u.platform AND lower(e.country_code) IS NOT DISTINCT FROM u.country_code
  GROUP BY ALL
)
SELECT date, app_version, count(t1) AS template_view, count(t2) AS editor_open, count(t3) AS export_tap,
       count(t4) AS purchase
FROM v GROUP BY date, app_version
