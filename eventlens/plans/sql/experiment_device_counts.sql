-- Device-grain experiment counts, each device in its first variant.
SELECT u.date, x.variant, u.new_old,
       CAST(sum(template_view) AS BIGINT) AS template_view, CAST(sum(editor_open) AS BIGINT) AS editor_open,
       CAST(sum(export_tap) AS BIGINT) AS export_tap, CAST(sum(purchase) AS BIGINT) AS purchase
FROM {{funnel_device}} u JOIN {{_first_variant}} x
  ON x.device_id = u.device_id AND x.exp_date <= u.date
GROUP BY u.date, x.variant, u.new_old
