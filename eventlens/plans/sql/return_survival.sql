-- Product-limit estimate of the time to the first return, by cohort month.
WITH c AS (
  SELECT device_id, CAST(date_trunc('month', action_date) AS DATE) AS cohort_month,
         date_diff('day', action_date, DATE '2026-04-30') AS followed,
         min(retain_date) FILTER (WHERE retain_date > 0) AS back
  FROM {{retention_rows}} GROUP BY device_id, action_date
),
o AS (
  SELECT c.cohort_month, CAST(r.o AS INTEGER) AS day_offset, count(*) AS at_risk, count(*) FILTER (WHERE c.back = r.o) AS returned
  FROM c, range(1, 62) r(o) WHERE c.followed >= r.o AND (c.back IS NULL OR c.back >= r.o)
  GROUP BY c.cohort_month, r.o
),
s AS (
  SELECT *, product(1 - returned / at_risk) OVER w AS not_returned,
         sum(CASE WHEN at_risk > returned THEN returned / (at_risk * (at_risk - returned)) END) OVER w AS spread
  FROM o WINDOW w AS (PARTITION BY cohort_month ORDER BY day_offset)
)
SELECT cohort_month, day_offset, at_risk, returned, not_returned,
       CASE WHEN not_returned > 0 THEN not_returned * sqrt(spread) END AS std_error
FROM s
