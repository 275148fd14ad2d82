-- Distinct devices in the 1, 7 and 28 days that end on each calendar day.
WITH a AS (SELECT DISTINCT device_id, event_date FROM {{_valid_rows}}),
days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS day FROM a),
c AS (
  SELECT day, count(DISTINCT CASE WHEN event_date = day THEN device_id END) AS daily,
         count(DISTINCT CASE WHEN event_date > day - 7 THEN device_id END) AS weekly,
         count(DISTINCT device_id) AS monthly
  FROM days LEFT JOIN a ON event_date BETWEEN day - 27 AND day GROUP BY day
)
SELECT *, CASE WHEN monthly > 0 THEN CAST(daily AS DOUBLE) / monthly END AS stickiness FROM c
