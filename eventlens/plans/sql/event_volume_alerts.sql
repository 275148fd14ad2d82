-- Daily events per name against the median of the same weekday in the four weeks before.
WITH c AS (
  SELECT event_name, event_date, count(DISTINCT event_id) AS n FROM {{_valid_rows}}
  WHERE event_date BETWEEN DATE '2025-09-03' AND DATE '2026-04-30' GROUP BY ALL
),
d AS (
  SELECT event_name, CAST(day AS DATE) AS event_date
  FROM (SELECT DISTINCT event_name FROM c), generate_series(DATE '2025-10-01', DATE '2026-04-30', INTERVAL 1 DAY) s(day)
),
e AS (
  SELECT d.event_date, d.event_name, coalesce(any_value(now.n), 0) AS events, median(coalesce(c.n, 0)) AS expected
  FROM d CROSS JOIN (VALUES (7), (14), (21), (28)) w(back)
  LEFT JOIN c ON c.event_name = d.event_name AND c.event_date = d.event_date - w.back
  LEFT JOIN c now ON now.event_name = d.event_name AND now.event_date = d.event_date
  GROUP BY d.event_date, d.event_name
)
SELECT *, (events - expected) / sqrt(greatest(expected, 1)) AS deviation,
       abs((events - expected) / sqrt(greatest(expected, 1))) > 5 AS alert
FROM e
