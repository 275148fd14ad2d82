-- New devices of October to December 2025 that came back in week four, by events of their first week.
WITH e AS (SELECT DISTINCT event_id, device_id, event_name, event_date FROM {{_valid_rows}}),
f AS (
  SELECT device_id, min(event_date) AS day0 FROM e GROUP BY device_id
  HAVING min(event_date) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
),
cohort AS (
  SELECT device_id, max(CASE WHEN event_date - day0 BETWEEN 21 AND 27 THEN 1 ELSE 0 END) AS back
  FROM e JOIN f USING (device_id) GROUP BY device_id
),
t AS (
  SELECT device_id, event_name, count(*) AS times FROM e JOIN f USING (device_id)
  WHERE event_date - day0 <= 6 GROUP BY device_id, event_name
),
m AS (
  SELECT n.event_name, k.min_times, cohort.back, CASE WHEN t.times >= k.min_times THEN 1 ELSE 0 END AS did
  FROM (SELECT DISTINCT event_name FROM t) n CROSS JOIN (SELECT CAST(unnest(range(1, 6)) AS INT) AS min_times) k CROSS JOIN cohort
  LEFT JOIN t ON t.device_id = cohort.device_id AND t.event_name = n.event_name
)
SELECT event_name, min_times, CAST(sum(did) AS BIGINT) AS devices, CAST(sum(did * back) AS BIGINT) AS returned,
       CAST(sum(1 - did) AS BIGINT) AS other_devices, CAST(sum((1 - did) * back) AS BIGINT) AS other_returned,
       CASE WHEN min(did) < max(did) AND min(back) < max(back) THEN corr(did, back) END AS correlation
FROM m GROUP BY event_name, min_times
