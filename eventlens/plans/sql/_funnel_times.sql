-- Funnel units with the time of each ordered step, found with joins: each
-- step's earliest time at or after the previous step's, same device,
-- session and UTC day.  Parameters: start, end, s1cond (step-one condition).
WITH r AS (
  SELECT device_id, session_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         "timestamp" AS ts, platform, lower(country_code) AS country_code, event_name,
         (event_name = 'template_view' AND coalesce(${s1cond}, FALSE)) AS is_s1
  FROM app_events
  WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '${start}' AND DATE '${end}'
    AND event_name IN ('template_view', 'editor_open', 'export_tap', 'purchase')
),
u1 AS (
  SELECT device_id, session_id, date, min(ts) AS t1
  FROM r WHERE is_s1 GROUP BY device_id, session_id, date
),
u2 AS (
  SELECT u1.device_id, u1.session_id, u1.date, u1.t1, min(r.ts) AS t2
  FROM u1 LEFT JOIN r ON r.event_name = 'editor_open' AND r.device_id = u1.device_id
    AND r.session_id = u1.session_id AND r.date = u1.date AND r.ts >= u1.t1
  GROUP BY u1.device_id, u1.session_id, u1.date, u1.t1
),
u3 AS (
  SELECT u2.device_id, u2.session_id, u2.date, u2.t1, u2.t2, min(r.ts) AS t3
  FROM u2 LEFT JOIN r ON r.event_name = 'export_tap' AND r.device_id = u2.device_id
    AND r.session_id = u2.session_id AND r.date = u2.date AND r.ts >= u2.t2
  GROUP BY u2.device_id, u2.session_id, u2.date, u2.t1, u2.t2
),
u4 AS (
  SELECT u3.device_id, u3.session_id, u3.date, u3.t1, u3.t2, u3.t3, min(r.ts) AS t4
  FROM u3 LEFT JOIN r ON r.event_name = 'purchase' AND r.device_id = u3.device_id
    AND r.session_id = u3.session_id AND r.date = u3.date AND r.ts >= u3.t3
  GROUP BY u3.device_id, u3.session_id, u3.date, u3.t1, u3.t2, u3.t3
),
firsts AS (
  SELECT u1.device_id, u1.session_id, u1.date,
         min(struct_pack(p_set := r.platform IS NOT NULL, platform := r.platform,
                         c_set := r.country_code IS NOT NULL, country_code := r.country_code)) AS a
  FROM u1 JOIN r ON r.is_s1 AND r.device_id = u1.device_id
    AND r.session_id IS NOT DISTINCT FROM u1.session_id AND r.date = u1.date AND r.ts = u1.t1
  GROUP BY u1.device_id, u1.session_id, u1.date
)
SELECT u4.device_id, u4.session_id, u4.date, u4.t1, u4.t2, u4.t3, u4.t4,
       f.a.platform AS platform, f.a.country_code AS country_code
FROM u4 JOIN firsts f ON f.device_id = u4.device_id
  AND f.session_id IS NOT DISTINCT FROM u4.session_id AND f.date = u4.date
