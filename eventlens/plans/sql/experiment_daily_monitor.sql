-- Devices and buyers per experiment, variant and day beside control's, with the least inverse evidence so far.
WITH x AS (
  SELECT experiment_id, device_id, min(struct_pack(t := "timestamp", v := variant)).v AS variant,
         CAST(timezone('UTC', min("timestamp")) AS DATE) AS exp_date
  FROM {{_all_participation}} GROUP BY experiment_id, device_id
),
b AS (
  SELECT x.experiment_id, x.variant, x.device_id, x.exp_date, min(p.event_date) AS bought
  FROM x LEFT JOIN {{event_log_load}} p ON p.device_id = x.device_id AND p.event_date >= x.exp_date
    AND p.event_name = 'purchase' AND isfinite(p.value) AND p.value > 0
  GROUP BY ALL
),
c AS (
  SELECT b.experiment_id, b.variant, CAST(r.d AS DATE) AS day,
         count(*) FILTER (WHERE b.exp_date <= r.d) AS devices, count(*) FILTER (WHERE b.bought <= r.d) AS buyers
  FROM b, range(DATE '2025-10-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d) GROUP BY ALL
),
p AS (
  SELECT v.*, k.devices AS control_devices, k.buyers AS control_buyers,
         (v.buyers + k.buyers) * ln(2) + lgamma(v.buyers + 1) + lgamma(k.buyers + 1) - lgamma(v.buyers + k.buyers + 2) AS evidence
  FROM c v JOIN c k ON k.experiment_id = v.experiment_id AND k.day = v.day AND k.variant = 'control' WHERE v.variant <> 'control'
)
SELECT experiment_id, variant, day, devices, control_devices, buyers, control_buyers,
       least(1.0, exp(-max(evidence) OVER (PARTITION BY experiment_id, variant ORDER BY day))) AS p_value
FROM p
