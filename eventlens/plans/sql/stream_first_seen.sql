-- The stream-maintained table equals the merged first/last seen table.
SELECT * FROM {{first_seen_merge}}
