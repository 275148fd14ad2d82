-- Tag entries on template views in Q4 2025, one row per entry with a variant.
SELECT e.device_id, e."timestamp", CAST(timezone('UTC', e."timestamp") AS DATE) AS d,
       t.tag.name AS experiment_id, t.tag.variant AS variant
FROM app_events e, (SELECT unnest(e.experiments) AS tag) t
WHERE e.event_name = 'template_view' AND e.device_id IS NOT NULL AND e."timestamp" IS NOT NULL
  AND CAST(timezone('UTC', e."timestamp") AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  AND t.tag.variant IS NOT NULL AND t.tag.name IS NOT NULL
