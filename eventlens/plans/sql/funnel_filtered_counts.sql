-- The funnel report with step one limited to neon-category template views.
SELECT * FROM {{_session_counts start=2025-10-01 end=2025-12-31 s1cond=try(json_extract_string(params,'$.category'))='neon' by=date,new_old}}
