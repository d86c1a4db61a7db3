-- Each distinct host sync whose status differs from the previous one
-- (ordered by sync time, then status with NULL first).
WITH syncs AS (
  SELECT DISTINCT ip, synced_at, status FROM machines WHERE synced_at IS NOT NULL
), ordered AS (
  SELECT *, lag(synced_at) OVER w AS previous_synced_at, lag(status) OVER w AS previous_status
  FROM syncs
  WINDOW w AS (PARTITION BY ip ORDER BY synced_at, status NULLS FIRST)
)
SELECT ip, previous_synced_at, previous_status, synced_at, status
FROM ordered
WHERE previous_synced_at IS NOT NULL AND status IS DISTINCT FROM previous_status
