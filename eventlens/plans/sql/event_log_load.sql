-- One row per valid event id: the copy received first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
  FROM {{_valid_rows}}
) WHERE rn = 1
