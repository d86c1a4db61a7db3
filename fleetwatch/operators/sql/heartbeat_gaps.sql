-- Per reporting ip, the UTC hours between its first and last heartbeat hour with no heartbeat.
WITH hours AS (
  SELECT DISTINCT ip, date_trunc('hour', seen_at) AS hour FROM heartbeats WHERE seen_at IS NOT NULL
), span AS (
  SELECT ip, min(hour) AS first_hour, max(hour) AS last_hour FROM hours GROUP BY ip
), cal AS (
  SELECT ip, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour FROM span
)
SELECT c.ip, c.hour FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM hours h WHERE h.ip IS NOT DISTINCT FROM c.ip AND h.hour = c.hour)
