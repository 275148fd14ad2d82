-- First installs and reinstalls per install date, app and store.
WITH r AS (SELECT DISTINCT install_id, device_id, app, "timestamp", store FROM {{_installs_clean}}),
f AS (
  SELECT device_id, app, min(struct_pack(t := "timestamp", i := install_id)).i AS first_id
  FROM r GROUP BY device_id, app
)
SELECT CAST(timezone('UTC', r."timestamp") AS DATE) AS install_date, r.app, r.store,
       count(DISTINCT CASE WHEN r.install_id = f.first_id THEN r.install_id END) AS first_installs,
       count(DISTINCT CASE WHEN r.install_id <> f.first_id THEN r.install_id END) AS reinstalls
FROM r JOIN f ON f.device_id = r.device_id AND f.app = r.app
GROUP BY ALL
