-- Session units paired with each exposure of the device dated on or before the unit.
SELECT u.device_id, u.session_id, u.date, x.variant, u.platform, u.country_code, u.new_old,
       u.template_view, u.editor_open, u.export_tap, u.purchase
FROM {{funnel_session}} u JOIN {{exposure_from_events}} x
  ON x.device_id = u.device_id AND x.exp_date <= u.date
