-- First use of the editor within 24 hours of each device's first install.
SELECT r.device_id, r.first_install, min(e."timestamp") AS activated_at
FROM {{install_registry_merge}} r
LEFT JOIN {{_valid_rows}} e ON e.device_id = r.device_id AND e.event_name = 'editor_open'
  AND e."timestamp" BETWEEN r.first_install AND r.first_install + INTERVAL 24 HOUR
WHERE r.app = 'com.example.editor' GROUP BY r.device_id, r.first_install
