-- One row per session unit of the standard funnel, Q4 2025.
SELECT * FROM {{_funnel_session start=2025-10-01 end=2025-12-31 s1cond=TRUE}}
