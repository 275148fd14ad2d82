-- The refreshed funnel table equals the session funnel rows of the range.
SELECT * FROM {{funnel_session}}
