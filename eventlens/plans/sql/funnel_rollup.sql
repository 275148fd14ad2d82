-- Session-grain counts with per-date subtotals and a grand total.
SELECT date, new_old,
       CAST(sum(template_view) AS BIGINT) AS template_view, CAST(sum(editor_open) AS BIGINT) AS editor_open,
       CAST(sum(export_tap) AS BIGINT) AS export_tap, CAST(sum(purchase) AS BIGINT) AS purchase
FROM {{funnel_session}} GROUP BY ROLLUP (date, new_old)
