-- The store_backlog rows read back from their report date.
SELECT DATE '2026-12-01' AS report_date, * FROM (WITH held AS (SELECT DISTINCT h.ip FROM holds h JOIN machines m ON m.ip = h.ip
    WHERE m.role = 'Storage' AND h.action IN ('suspend', 'stop')
    AND regexp_full_match(h.service, 'db.*')
    AND m.label LIKE '%DB%' AND m.label NOT LIKE '%SPARE%'
    AND (h.reason LIKE '%-%'))
SELECT s.ip, s.directory, m.label, s.num_files, s.total_size // 1048576 AS backlog_gb, m.replica,
       CASE WHEN s.total_size // 1048576 >= 80 THEN 'critical'
            WHEN s.total_size // 1048576 > 40 THEN 'warning' ELSE 'ok' END AS severity
FROM store_dirs s JOIN machines m ON m.ip = s.ip
WHERE s.directory <> '/db/backup/error'
  AND s.total_size // 1048576 >= 20
  AND m.label NOT LIKE '%SPARE%'
  AND m.status <> 'INACTIVE'
  AND NOT EXISTS (SELECT 1 FROM held WHERE held.ip = s.ip)
) b
