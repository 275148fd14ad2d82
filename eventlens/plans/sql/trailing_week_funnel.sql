-- The funnel report for 2026-01-23 to 2026-01-30.
SELECT * FROM {{_session_counts start=2026-01-23 end=2026-01-30 s1cond=TRUE by=date,new_old}}
