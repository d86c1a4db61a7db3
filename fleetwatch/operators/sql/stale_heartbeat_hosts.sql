-- Known hosts whose last heartbeat is over two hours old.
WITH latest_machine AS (
  SELECT ip, label, datacenter, replica, status, role, nwtag, synced_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY synced_at DESC NULLS LAST,
             label NULLS LAST, status NULLS LAST) AS rn FROM machines) x WHERE rn = 1
)
SELECT b.ip, m.label, m.status, b.last_seen
FROM (SELECT ip, max(seen_at) AS last_seen FROM heartbeats GROUP BY ip) b
JOIN latest_machine m ON m.ip = b.ip
WHERE b.last_seen < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 2 HOUR
