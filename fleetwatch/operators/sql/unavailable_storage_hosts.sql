-- Storage hosts of the main class that are held or send no heartbeat, with why.
SELECT ip, datacenter, label, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY branch, reason NULLS LAST,
           label NULLS LAST, datacenter NULLS LAST) AS rn
  FROM (
    SELECT h.ip, m.datacenter, m.label, h.reason, 0 AS branch
    FROM holds h JOIN machines m ON m.ip = h.ip
    WHERE m.role = 'Storage' AND h.action IN ('suspend', 'stop')
    AND regexp_full_match(h.service, 'db.*')
    AND contains(m.label, 'DB_VD') AND m.label NOT LIKE '%SPARE%'
    AND (h.reason LIKE '%evicted%' OR h.reason LIKE '%-%')
    UNION ALL
    SELECT m.ip, m.datacenter, m.label, 'down' AS reason, 1 AS branch
    FROM machines m
    WHERE contains(m.label, 'DB_VD') AND NOT EXISTS (SELECT 1 FROM heartbeats b WHERE b.ip = m.ip)
  ) u
) t WHERE rn = 1
ORDER BY label, ip
