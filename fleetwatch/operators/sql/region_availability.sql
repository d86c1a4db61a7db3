-- Per region and hour of the day before 2026-12-01: its hosts and those that reported.
WITH hours AS (
  SELECT TIMESTAMPTZ '2026-11-30 00:00:00+00' + to_hours(h) AS hour FROM range(24) t(h)
), members AS (
  SELECT DISTINCT region, ip FROM machine_regions WHERE region IS NOT NULL
)
SELECT m.region, h.hour, count(DISTINCT m.ip) AS hosts,
       count(DISTINCT CASE WHEN b.ip IS NOT NULL THEN m.ip END) AS reporting
FROM members m CROSS JOIN hours h
LEFT JOIN heartbeats b ON b.ip = m.ip AND date_trunc('hour', b.seen_at) = h.hour
GROUP BY 1, 2
