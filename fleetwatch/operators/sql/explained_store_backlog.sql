-- Current backlogs on hosts with a ticketed database hold, with the latest such hold.
WITH held AS (SELECT h.ip, h.action, h.service, h.reason, h.held_at,
    row_number() OVER (PARTITION BY h.ip ORDER BY h.held_at DESC, h.reason, h.action, h.service) AS place
    FROM holds h JOIN machines m ON m.ip = h.ip
    WHERE m.role = 'Storage' AND h.action IN ('suspend', 'stop')
    AND regexp_full_match(h.service, 'db.*')
    AND m.label LIKE '%DB%' AND m.label NOT LIKE '%SPARE%'
    AND (h.reason LIKE '%-%')),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, directory ORDER BY observed_at DESC NULLS LAST,
             received_at DESC NULLS LAST, total_size DESC NULLS LAST, num_files DESC NULLS LAST,
             max_size DESC NULLS LAST) AS rn
    FROM store_dirs) x WHERE rn = 1
)
SELECT s.ip, s.directory, m.label, s.num_files, s.total_size // 1048576 AS backlog_gb, m.replica,
       CASE WHEN s.total_size // 1048576 >= 80 THEN 'critical'
            WHEN s.total_size // 1048576 > 40 THEN 'warning' ELSE 'ok' END AS severity,
       h.action, h.service, h.reason, h.held_at
FROM latest s JOIN machines m ON m.ip = s.ip JOIN held h ON h.ip = s.ip AND h.place = 1
WHERE s.directory <> '/db/backup/error'
  AND s.total_size // 1048576 >= 20
  AND m.label NOT LIKE '%SPARE%'
  AND m.status <> 'INACTIVE'
