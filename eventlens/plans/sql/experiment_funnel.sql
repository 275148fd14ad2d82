-- Session units of exposed devices in their first variant.
SELECT u.device_id, u.session_id, u.date, x.variant, u.platform, u.country_code, u.new_old,
       u.template_view, u.editor_open, u.export_tap, u.purchase
FROM {{funnel_session}} u JOIN {{_first_variant}} x
  ON x.device_id = u.device_id AND x.exp_date <= u.date
