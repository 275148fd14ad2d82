-- Experiment counts with first variants read from step-one tags.
WITH f AS (
  SELECT device_id, min(struct_pack(t := "timestamp", v := variant)).v AS variant,
         CAST(timezone('UTC', min("timestamp")) AS DATE) AS exp_date
  FROM {{_tags}} WHERE experiment_id = 'exp_checkout_v2' GROUP BY device_id
)
SELECT u.date, f.variant, u.new_old,
       CAST(sum(template_view) AS BIGINT) AS template_view, CAST(sum(editor_open) AS BIGINT) AS editor_open,
       CAST(sum(export_tap) AS BIGINT) AS export_tap, CAST(sum(purchase) AS BIGINT) AS purchase
FROM {{funnel_session}} u JOIN f ON f.device_id = u.device_id AND f.exp_date <= u.date
GROUP BY u.date, f.variant, u.new_old
