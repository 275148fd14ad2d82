-- Experiment funnel counts by date, variant and new_old.
SELECT date, variant, new_old,
       CAST(sum(template_view) AS BIGINT) AS template_view, CAST(sum(editor_open) AS BIGINT) AS editor_open,
       CAST(sum(export_tap) AS BIGINT) AS export_tap, CAST(sum(purchase) AS BIGINT) AS purchase
FROM {{experiment_funnel}} GROUP BY date, variant, new_old
