-- Experiment counts from undated memberships, every variant of a device.
SELECT u.date, m.variant, u.new_old,
       CAST(sum(template_view) AS BIGINT) AS template_view, CAST(sum(editor_open) AS BIGINT) AS editor_open,
       CAST(sum(export_tap) AS BIGINT) AS export_tap, CAST(sum(purchase) AS BIGINT) AS purchase
FROM {{funnel_session}} u JOIN {{membership_from_events}} m ON m.device_id = u.device_id
GROUP BY u.date, m.variant, u.new_old
