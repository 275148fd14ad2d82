-- Device-grain counts by date and platform.
SELECT date, platform,
       CAST(sum(template_view) AS BIGINT) AS template_view, CAST(sum(editor_open) AS BIGINT) AS editor_open,
       CAST(sum(export_tap) AS BIGINT) AS export_tap, CAST(sum(purchase) AS BIGINT) AS purchase
FROM {{funnel_device}} GROUP BY date, platform
