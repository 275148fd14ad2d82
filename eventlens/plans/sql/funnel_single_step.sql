-- Event-grain one-step funnel.
SELECT device_id, session_id, date, platform, country_code, new_old, 1 AS template_view
FROM {{new_old_label}} WHERE device_id IS NOT NULL
