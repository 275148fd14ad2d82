-- Converted session units per date with mean and max seconds to purchase.
WITH d AS (
  SELECT date, (epoch_us(purchase_at) - epoch_us(template_view_at)) / 1e6 AS s
  FROM {{funnel_step_times}} WHERE purchase_at IS NOT NULL
)
SELECT date, count(*) AS converted, avg(s) AS mean_seconds, max(s) AS max_seconds
FROM d GROUP BY date
