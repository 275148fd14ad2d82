-- Session-grain counts by date and new_old.
SELECT * FROM {{_session_counts start=2025-10-01 end=2025-12-31 s1cond=TRUE by=date,new_old}}
