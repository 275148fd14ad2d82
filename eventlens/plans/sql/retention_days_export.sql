-- The written return-day export.
SELECT * FROM {{retained_days}}
