-- Cohort devices joined to their active days.
SELECT c.device_id, 'app_open' AS action_name, c.action_date, a.event_date,
       CAST(date_diff('day', c.action_date, a.event_date) AS INTEGER) AS retain_date
FROM {{new_cohort}} c JOIN {{_retention_days}} a
  ON a.device_id = c.device_id AND a.event_date >= c.action_date
