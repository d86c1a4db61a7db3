-- Per reporting ip, each run of consecutive UTC hours without a heartbeat between its
-- first and last heartbeat hour: first and last missed hour and the run's length.
WITH hours AS (
  SELECT DISTINCT ip, date_trunc('hour', seen_at) AS hour FROM heartbeats WHERE seen_at IS NOT NULL
), span AS (
  SELECT ip, min(hour) AS first_hour, max(hour) AS last_hour FROM hours GROUP BY ip
), cal AS (
  SELECT ip, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour FROM span
), gaps AS (
  SELECT c.ip, c.hour FROM cal c
  WHERE NOT EXISTS (SELECT 1 FROM hours h WHERE h.ip IS NOT DISTINCT FROM c.ip AND h.hour = c.hour)
), numbered AS (
  SELECT ip, hour, CAST(floor(epoch(hour) / 3600) AS BIGINT)
           - row_number() OVER (PARTITION BY ip ORDER BY hour) AS run
  FROM gaps
)
SELECT ip, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours
FROM numbered GROUP BY ip, run
