-- Distinct devices by cohort week and week offset.
SELECT 'week' || CAST(date_diff('day', DATE '2026-03-01', action_date) // 7 AS VARCHAR) AS initial_week,
       'week' || CAST(retain_date // 7 AS VARCHAR) AS retain_week,
       action_name, count(DISTINCT device_id) AS retained_count
FROM {{retention_rows}} GROUP BY ALL
