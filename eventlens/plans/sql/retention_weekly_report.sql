-- The written weekly matrix.
SELECT * FROM {{retention_weekly}}
