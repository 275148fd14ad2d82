-- Session-grain counts by platform and country.
SELECT * FROM {{_session_counts start=2025-10-01 end=2025-12-31 s1cond=TRUE by=platform,country_code}}
