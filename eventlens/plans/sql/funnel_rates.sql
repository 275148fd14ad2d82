-- Session-grain step rates relative to step one.
SELECT date, new_old,
       sum(template_view) / sum(template_view) AS template_view,
       sum(editor_open) / sum(template_view) AS editor_open,
       sum(export_tap) / sum(template_view) AS export_tap,
       sum(purchase) / sum(template_view) AS purchase
FROM {{funnel_session}} GROUP BY date, new_old
