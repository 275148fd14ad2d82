-- Step rates by date, variant and new_old.
SELECT date, variant, new_old,
       sum(template_view) / sum(template_view) AS template_view,
       sum(editor_open) / sum(template_view) AS editor_open,
       sum(export_tap) / sum(template_view) AS export_tap,
       sum(purchase) / sum(template_view) AS purchase
FROM {{experiment_funnel}} GROUP BY date, variant, new_old
