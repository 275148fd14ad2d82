-- Scanned template views whose params JSON has category "neon".
SELECT * FROM {{event_scan}}
WHERE coalesce(try(json_extract_string(params, '$.category')) = 'neon', FALSE)
