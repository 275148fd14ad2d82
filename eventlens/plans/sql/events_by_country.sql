-- Events and devices per normalized country code in Q4 2025, by each event's first received copy.
WITH f AS (
  SELECT DISTINCT ON (event_id) event_id, device_id,
         upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) AS country
  FROM {{_valid_rows}}
  WHERE event_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  ORDER BY event_id, received_at, country_code NULLS FIRST
), c AS (
  SELECT country, count(*) AS events, count(DISTINCT device_id) AS devices FROM f GROUP BY country
)
SELECT c.country, k.country_name, k.region, c.events, c.devices
FROM c LEFT JOIN countries k ON k.country_code = c.country
