-- The stream-maintained funnel table equals the session funnel rows.
SELECT * FROM {{funnel_session}}
