-- Hosts that any of six checks reports, with the checks, their rows and the worst severity.
WITH found AS (
  SELECT ip, 'uninstalled_hosts' AS check_name, 'ok' AS severity FROM (
SELECT m.ip, m.label, m.datacenter, m.replica, m.status, m.role, m.nwtag
FROM machine_regions r
JOIN machines m ON m.ip = r.ip
WHERE NOT EXISTS (SELECT 1 FROM installs i WHERE i.ip = r.ip)
  AND r.region IN (SELECT r2.region FROM machine_regions r2
                   WHERE r2.region IS NOT NULL
                     AND EXISTS (SELECT 1 FROM installs i2 WHERE i2.ip = r2.ip))
  AND m.nwtag LIKE '%PROC%'
  AND m.status <> 'INACTIVE'
  )
  UNION ALL
  SELECT ip, 'held_fetchers' AS check_name, 'ok' AS severity FROM (
SELECT ip, action, service, reason, label, replica, role, status, nwtag
FROM (
  SELECT h.ip, h.action, h.service, h.reason, m.label, m.replica, m.role, m.status, m.nwtag,
         row_number() OVER (PARTITION BY h.ip ORDER BY h.action NULLS LAST, h.service NULLS LAST,
           h.reason NULLS LAST, m.label NULLS LAST, m.replica NULLS LAST, m.role NULLS LAST,
           m.status NULLS LAST, m.nwtag NULLS LAST) AS rn
  FROM holds h JOIN machines m ON m.ip = h.ip
  WHERE m.nwtag = 'PROC::FETCH' AND h.reason NOT LIKE '%RoleSetup%'
) t WHERE rn = 1
  )
  UNION ALL
  SELECT ip, 'stale_input_dirs' AS check_name, severity AS severity FROM (
SELECT ip, directory, nwtag, role, label, num_files, total_size // 1000000 AS size_mb, replica,
       (latest_ts - oldest_ts) // 3600 AS span_hours, oldest_ts, latest_ts,
       CASE WHEN (latest_ts - oldest_ts) // 3600 >= 20 THEN 'critical'
            WHEN (latest_ts - oldest_ts) // 3600 > 10 THEN 'warning' ELSE 'ok' END AS severity
FROM (
  SELECT d.ip, d.directory, m.nwtag, m.role, m.label, d.num_files, d.total_size, m.replica,
         d.oldest_ts, d.latest_ts,
         row_number() OVER (PARTITION BY d.ip, d.directory ORDER BY d.oldest_ts NULLS LAST,
           d.latest_ts DESC NULLS LAST, d.total_size DESC NULLS LAST, d.num_files DESC NULLS LAST,
           m.label NULLS LAST, m.replica NULLS LAST, m.role NULLS LAST) AS rn
  FROM input_dirs d JOIN machines m ON m.ip = d.ip
  WHERE (d.total_size // 1000000 > 500 OR d.num_files > 250)
    AND (d.latest_ts - d.oldest_ts) // 3600 > 4
    AND d.directory NOT LIKE '%/done/%'
    AND d.directory <> '/data/logs/'
    AND NOT regexp_full_match(d.directory, '.*work/')
    AND NOT regexp_full_match(d.directory, '.*index/')
    AND m.status = 'ACTIVE' AND m.nwtag = 'PROC::FETCH'
) t WHERE rn = 1
ORDER BY oldest_ts NULLS LAST, ip, directory
  )
  UNION ALL
  SELECT ip, 'unavailable_storage_hosts' AS check_name, 'ok' AS severity FROM (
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
  )
  UNION ALL
  SELECT ip, 'transfer_backlog' AS check_name, 'ok' AS severity FROM (
SELECT t.ip, t.directory, t.size, m.label, m.replica
FROM transfer_dirs t JOIN machines m ON m.ip = t.ip
WHERE t.directory LIKE '/spool/pull_q/%' AND t.size > 50000
  )
  UNION ALL
  SELECT ip, 'store_backlog_current' AS check_name, severity AS severity FROM (
WITH held AS (SELECT DISTINCT h.ip FROM holds h JOIN machines m ON m.ip = h.ip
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
            WHEN s.total_size // 1048576 > 40 THEN 'warning' ELSE 'ok' END AS severity
FROM latest s JOIN machines m ON m.ip = s.ip
WHERE s.directory <> '/db/backup/error'
  AND s.total_size // 1048576 >= 20
  AND m.label NOT LIKE '%SPARE%'
  AND m.status <> 'INACTIVE'
  AND NOT EXISTS (SELECT 1 FROM held WHERE held.ip = s.ip)
ORDER BY backlog_gb DESC NULLS LAST, s.ip, s.directory
  )
)
SELECT f.ip, (SELECT min(label) FROM machines m WHERE m.ip = f.ip) AS label,
       list_sort(list(DISTINCT check_name)) AS checks, count(*) AS findings,
       CASE WHEN bool_or(severity = 'critical') THEN 'critical' WHEN bool_or(severity = 'warning') THEN 'warning'
            ELSE 'ok' END AS severity
FROM found f GROUP BY f.ip
