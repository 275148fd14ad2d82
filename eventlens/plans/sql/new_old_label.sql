-- Normalized template views labelled by same-day install.
SELECT n.*, CASE WHEN i.device_id IS NULL THEN 'old' ELSE 'new' END AS new_old
FROM {{event_normalize}} n
LEFT JOIN {{_install_dates}} i ON i.device_id = n.device_id AND i.install_date = n.date
