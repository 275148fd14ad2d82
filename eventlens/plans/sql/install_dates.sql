-- Distinct install days of the main app.
SELECT * FROM {{_install_dates}}
