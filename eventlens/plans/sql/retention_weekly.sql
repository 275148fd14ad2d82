-- The weekly counts as a matrix with columns week0..week8.
SELECT initial_week,
  max(CASE WHEN retain_week = 'week0' THEN retained_count END) AS week0,
  max(CASE WHEN retain_week = 'week1' THEN retained_count END) AS week1,
  max(CASE WHEN retain_week = 'week2' THEN retained_count END) AS week2,
  max(CASE WHEN retain_week = 'week3' THEN retained_count END) AS week3,
  max(CASE WHEN retain_week = 'week4' THEN retained_count END) AS week4,
  max(CASE WHEN retain_week = 'week5' THEN retained_count END) AS week5,
  max(CASE WHEN retain_week = 'week6' THEN retained_count END) AS week6,
  max(CASE WHEN retain_week = 'week7' THEN retained_count END) AS week7,
  max(CASE WHEN retain_week = 'week8' THEN retained_count END) AS week8
FROM {{retention_weekly_counts}} GROUP BY initial_week
