-- Longest funnel chain of each device within seven days, and its shortest time:
-- every event carries the latest start of a chain that ends there.
WITH r AS (
  SELECT device_id, epoch_us("timestamp") AS t,
         list_position(['template_view', 'editor_open', 'export_tap', 'purchase'], event_name) AS step
  FROM app_events
  WHERE device_id IS NOT NULL AND event_name IN ('template_view', 'editor_open', 'export_tap', 'purchase')
    AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
),
s1 AS (SELECT *, CASE WHEN step = 1 THEN t END AS a1 FROM r),
s2 AS (SELECT *, CASE WHEN step = 2 THEN max(a1) OVER w END AS a2 FROM s1 WINDOW w AS (PARTITION BY device_id ORDER BY t)),
s3 AS (SELECT *, CASE WHEN step = 3 THEN max(a2) OVER w END AS a3 FROM s2 WINDOW w AS (PARTITION BY device_id ORDER BY t)),
s4 AS (SELECT *, CASE WHEN step = 4 THEN max(a3) OVER w END AS a4 FROM s3 WINDOW w AS (PARTITION BY device_id ORDER BY t)),
d AS (
  SELECT device_id, min(t - a2) AS d2, min(t - a3) AS d3, min(t - a4) AS d4
  FROM s4 GROUP BY device_id HAVING count(a1) > 0
)
SELECT device_id,
  CASE WHEN d4 <= 604800000000 THEN 4 WHEN d3 <= 604800000000 THEN 3 WHEN d2 <= 604800000000 THEN 2 ELSE 1 END AS steps_reached,
  CASE WHEN d4 <= 604800000000 THEN d4 WHEN d3 <= 604800000000 THEN d3 WHEN d2 <= 604800000000 THEN d2 ELSE 0 END / 1e6 AS seconds
FROM d
