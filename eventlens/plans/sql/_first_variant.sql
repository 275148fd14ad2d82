-- Each device's first variant (earliest time, then least name) and its date.
SELECT device_id, min(struct_pack(t := "timestamp", v := variant)).v AS variant,
       CAST(timezone('UTC', min("timestamp")) AS DATE) AS exp_date
FROM {{_participation}} GROUP BY device_id
