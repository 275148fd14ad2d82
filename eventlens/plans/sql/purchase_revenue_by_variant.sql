-- Purchases and refunds from the exposure day on, per experiment and first variant.
WITH x AS (
  SELECT experiment_id, device_id, min(struct_pack(t := "timestamp", v := variant)).v AS variant,
         CAST(timezone('UTC', min("timestamp")) AS DATE) AS exp_date
  FROM {{_all_participation}} GROUP BY experiment_id, device_id
),
p AS (
  SELECT device_id, event_date, value FROM {{event_log_load}}
  WHERE event_name = 'purchase' AND isfinite(value) AND value <> 0 AND event_date <= DATE '2025-12-31'
)
SELECT x.experiment_id, x.variant, count(DISTINCT x.device_id) AS devices,
  count(*) FILTER (WHERE p.value > 0) AS purchases, coalesce(sum(p.value) FILTER (WHERE p.value > 0), 0.0) AS revenue,
  avg(p.value) FILTER (WHERE p.value > 0) AS mean_purchase,
  count(*) FILTER (WHERE p.value < 0) AS refunds, coalesce(sum(p.value) FILTER (WHERE p.value < 0), 0.0) AS refunded
FROM x LEFT JOIN p ON p.device_id = x.device_id AND p.event_date >= x.exp_date
GROUP BY x.experiment_id, x.variant
