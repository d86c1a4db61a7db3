-- Per service: distinct resume instants, and how many were followed by a suspend or stop
-- of the same host service strictly later and at most one day later.
WITH instants AS (
  SELECT DISTINCT ip, service, held_at, action IN ('suspend', 'stop') AS is_hold
  FROM holds WHERE action IN ('resume', 'suspend', 'stop')
), resumes AS (
  SELECT r.ip, r.service, r.held_at,
         (SELECT min(h.held_at) FROM instants h
          WHERE h.is_hold AND h.ip IS NOT DISTINCT FROM r.ip AND h.service IS NOT DISTINCT FROM r.service
            AND h.held_at > r.held_at) AS next_hold_at
  FROM instants r WHERE NOT r.is_hold
)
SELECT service, count(*) AS resumes,
       count(*) FILTER (WHERE next_hold_at <= held_at + INTERVAL 1 DAY)
         AS reopened_within_day
FROM resumes GROUP BY service
