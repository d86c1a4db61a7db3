-- The host and data-flow findings for 2026-12-01: seven checks as text cells.
SELECT 'hosts' AS report, DATE '2026-12-01' AS report_date, CAST(1 AS INTEGER) AS section_no,
       'uninstalled_hosts' AS check_name, 'ok' AS severity, [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(datacenter AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), ''), coalesce(CAST(status AS VARCHAR), ''), coalesce(CAST(role AS VARCHAR), ''), coalesce(CAST(nwtag AS VARCHAR), '')] AS cells
FROM (
SELECT m.ip, m.label, m.datacenter, m.replica, m.status, m.role, m.nwtag
FROM machine_regions r
JOIN machines m ON m.ip = r.ip
WHERE NOT EXISTS (SELECT 1 FROM installs i WHERE i.ip = r.ip)
  AND r.region IN (SELECT r2.region FROM machine_regions r2
                   WHERE r2.region IS NOT NULL
                     AND EXISTS (SELECT 1 FROM installs i2 WHERE i2.ip = r2.ip))
  AND m.nwtag LIKE '%PROC%'
  AND m.status <> 'INACTIVE'
) s1
UNION ALL
SELECT 'hosts' AS report, DATE '2026-12-01' AS report_date, CAST(2 AS INTEGER) AS section_no,
       'held_fetchers' AS check_name, 'ok' AS severity, [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(action AS VARCHAR), ''), coalesce(CAST(service AS VARCHAR), ''), coalesce(CAST(reason AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), ''), coalesce(CAST(role AS VARCHAR), ''), coalesce(CAST(status AS VARCHAR), ''), coalesce(CAST(nwtag AS VARCHAR), '')] AS cells
FROM (
SELECT ip, action, service, reason, label, replica, role, status, nwtag
FROM (
  SELECT h.ip, h.action, h.service, h.reason, m.label, m.replica, m.role, m.status, m.nwtag,
         row_number() OVER (PARTITION BY h.ip ORDER BY h.action NULLS LAST, h.service NULLS LAST,
           h.reason NULLS LAST, m.label NULLS LAST, m.replica NULLS LAST, m.role NULLS LAST,
           m.status NULLS LAST, m.nwtag NULLS LAST) AS rn
  FROM holds h JOIN machines m ON m.ip = h.ip
  WHERE m.nwtag = 'PROC::FETCH' AND h.reason NOT LIKE '%RoleSetup%'
) t WHERE rn = 1
) s2
UNION ALL
SELECT 'hosts' AS report, DATE '2026-12-01' AS report_date, CAST(3 AS INTEGER) AS section_no,
       'stale_input_dirs' AS check_name, severity AS severity, [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(directory AS VARCHAR), ''), coalesce(CAST(nwtag AS VARCHAR), ''), coalesce(CAST(role AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(num_files AS VARCHAR), ''), coalesce(CAST(size_mb AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), ''), coalesce(CAST(span_hours AS VARCHAR), ''), coalesce(CAST(oldest_ts AS VARCHAR), ''), coalesce(CAST(latest_ts AS VARCHAR), ''), coalesce(CAST(severity AS VARCHAR), '')] AS cells
FROM (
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
) s3
UNION ALL
SELECT 'hosts' AS report, DATE '2026-12-01' AS report_date, CAST(4 AS INTEGER) AS section_no,
       'unavailable_storage_hosts' AS check_name, 'ok' AS severity, [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(datacenter AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(reason AS VARCHAR), '')] AS cells
FROM (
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
) s4
UNION ALL
SELECT 'hosts' AS report, DATE '2026-12-01' AS report_date, CAST(5 AS INTEGER) AS section_no,
       'transfer_backlog' AS check_name, 'ok' AS severity, [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(directory AS VARCHAR), ''), coalesce(CAST(size AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), '')] AS cells
FROM (
SELECT t.ip, t.directory, t.size, m.label, m.replica
FROM transfer_dirs t JOIN machines m ON m.ip = t.ip
WHERE t.directory LIKE '/spool/pull_q/%' AND t.size > 50000
) s5
UNION ALL
SELECT 'hosts' AS report, DATE '2026-12-01' AS report_date, CAST(6 AS INTEGER) AS section_no,
       'outgoing_files_by_replica' AS check_name, 'ok' AS severity, [coalesce(CAST(replica AS VARCHAR), ''), coalesce(CAST(num_files AS VARCHAR), '')] AS cells
FROM (
SELECT m.replica, CAST(sum(d.num_files) AS BIGINT) AS num_files
FROM input_dirs d JOIN machines m ON m.ip = d.ip
WHERE d.directory LIKE '%/fetch/outgoing/%'
GROUP BY m.replica
) s6
UNION ALL
SELECT 'hosts' AS report, DATE '2026-12-01' AS report_date, CAST(7 AS INTEGER) AS section_no,
       'daily_throughput_by_replica' AS check_name, 'ok' AS severity, [coalesce(CAST(replica AS VARCHAR), ''), coalesce(CAST(in_files AS VARCHAR), ''), coalesce(CAST(out_files AS VARCHAR), '')] AS cells
FROM (
SELECT m.replica, CAST(sum(t.num_input_files) AS BIGINT) AS in_files,
       CAST(sum(t.num_output_files) AS BIGINT) AS out_files
FROM daily_transfers t JOIN machines m ON m.ip = t.ip
GROUP BY m.replica
) s7
