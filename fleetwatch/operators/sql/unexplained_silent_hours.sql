-- Hours without a heartbeat of a storage host that no hold overlaps.
WITH hours AS (
  SELECT TIMESTAMPTZ '2026-11-30 00:00:00+00' + to_hours(h) AS hour FROM range(24) t(h)
), spans AS (
  SELECT ip, held_at, (SELECT min(r.held_at) FROM holds r WHERE r.ip = h.ip AND r.service = h.service
                         AND r.action = 'resume' AND r.held_at > h.held_at) AS resumed_at
  FROM holds h WHERE action IN ('suspend', 'stop')
)
SELECT m.ip, h.hour
FROM (SELECT DISTINCT ip FROM machines WHERE role = 'Storage') m CROSS JOIN hours h
WHERE NOT EXISTS (SELECT 1 FROM heartbeats b WHERE b.ip = m.ip AND b.seen_at >= h.hour
                    AND b.seen_at < h.hour + INTERVAL 1 HOUR)
  AND NOT EXISTS (SELECT 1 FROM spans s WHERE s.ip = m.ip AND s.held_at < h.hour + INTERVAL 1 HOUR
                    AND (s.resumed_at IS NULL OR s.resumed_at > h.hour))
