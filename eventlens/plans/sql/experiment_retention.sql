-- Share of each variant's exposed devices active 0 to 28 days after exposure.
WITH x AS (SELECT * FROM {{_first_variant}}),
a AS (
  SELECT DISTINCT device_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM app_events
  WHERE event_name = 'app_open' AND "timestamp" IS NOT NULL
),
o AS (SELECT CAST(unnest(range(29)) AS INTEGER) AS k)
SELECT x.variant, o.k AS day_offset, count(*) AS devices, count(a.d) AS retained, count(a.d) / count(*) AS share
FROM x CROSS JOIN o LEFT JOIN a ON a.device_id = x.device_id AND a.d = x.exp_date + o.k
GROUP BY x.variant, o.k
