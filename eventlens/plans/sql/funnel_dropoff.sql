-- Per date and step: units and shares kept.
WITH c AS (
  SELECT date, sum(template_view) AS s1, sum(editor_open) AS s2, sum(export_tap) AS s3,
         sum(purchase) AS s4
  FROM {{funnel_session}} GROUP BY date
),
l AS (
  SELECT date, 1 AS step, 'template_view' AS step_name, s1 AS units, NULL AS prev, s1 AS first FROM c
  UNION ALL SELECT date, 2, 'editor_open', s2, s1, s1 FROM c
  UNION ALL SELECT date, 3, 'export_tap', s3, s2, s1 FROM c
  UNION ALL SELECT date, 4, 'purchase', s4, s3, s1 FROM c
)
SELECT date, CAST(step AS INTEGER) AS step, step_name, CAST(units AS BIGINT) AS units,
       CASE WHEN prev > 0 THEN units / prev END AS from_previous,
       CASE WHEN first > 0 THEN units / first END AS from_first
FROM l
