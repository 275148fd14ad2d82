-- Events in the 28 days from exposure on, adjusted for those in the 28 days before it.
WITH x AS (
  SELECT device_id, min(struct_pack(t := "timestamp", v := variant)).v AS variant,
         CAST(timezone('UTC', min("timestamp")) AS DATE) AS exp_date
  FROM {{_participation}} GROUP BY device_id
),
a AS (
  SELECT x.device_id, x.variant,
         count(e.event_id) FILTER (WHERE e.event_date >= x.exp_date) AS y, count(e.event_id) FILTER (WHERE e.event_date < x.exp_date) AS x
  FROM x LEFT JOIN {{event_log_load}} e ON e.device_id = x.device_id AND e.event_date BETWEEN x.exp_date - 28 AND x.exp_date + 27
  GROUP BY x.device_id, x.variant
),
t AS (SELECT CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) ELSE 0 END AS theta, avg(x) AS mx FROM a),
z AS (SELECT a.*, a.y - t.theta * (a.x - t.mx) AS z FROM a, t),
v AS (SELECT variant, count(*) AS devices, avg(y) AS mean, avg(z) AS adjusted_mean, var_samp(z) / count(*) AS noise FROM z GROUP BY variant)
SELECT v.variant, v.devices, v.mean, v.adjusted_mean,
       CASE WHEN v.variant <> 'control' THEN v.adjusted_mean - c.adjusted_mean END AS effect,
       CASE WHEN v.variant <> 'control' THEN sqrt(v.noise + c.noise) END AS std_error
FROM v LEFT JOIN v c ON c.variant = 'control'
