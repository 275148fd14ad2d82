-- Devices in two or more variants of an experiment.
SELECT experiment_id, device_id, list_sort(list_distinct(list(variant))) AS variants,
       min(struct_pack(t := "timestamp", v := variant)).v AS first_variant
FROM {{_all_participation}} GROUP BY experiment_id, device_id
HAVING count(DISTINCT variant) >= 2
