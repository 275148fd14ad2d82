-- Pooled share of cohort devices active on each offset 0..60.
WITH o AS (SELECT CAST(range AS INTEGER) AS "offset" FROM range(0, 61)),
c AS (SELECT action_date FROM {{new_cohort}}),
r AS (SELECT retain_date, count(*) AS n FROM {{retention_rows}} GROUP BY retain_date),
e AS (
  SELECT o."offset", count(c.action_date) AS eligible
  FROM o LEFT JOIN c ON c.action_date + o."offset" <= DATE '2026-04-30'
  GROUP BY o."offset"
)
SELECT e."offset", e.eligible, CAST(coalesce(r.n, 0) AS BIGINT) AS retained,
       CASE WHEN e.eligible > 0 THEN coalesce(r.n, 0) / e.eligible END AS share
FROM e LEFT JOIN r ON r.retain_date = e."offset"
