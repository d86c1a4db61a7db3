-- Storage findings with one coloured, escaped HTML table row each.
SELECT f.*, '<tr bgcolor="' || CASE f.severity WHEN 'warning' THEN '#FF9900' WHEN 'critical' THEN 'RED' ELSE 'WHITE' END
       || '">' || array_to_string(list_transform(f.cells, lambda c: '<td>' ||
          replace(replace(replace(replace(c, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
          || '</td>'), '') || '</tr>' AS html
FROM (
SELECT 'storage' AS report, DATE '2026-12-01' AS report_date, CAST(1 AS INTEGER) AS section_no,
       'store_backlog' AS check_name, severity AS severity, [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(directory AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(num_files AS VARCHAR), ''), coalesce(CAST(backlog_gb AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), ''), coalesce(CAST(severity AS VARCHAR), '')] AS cells
FROM (
WITH held AS (SELECT DISTINCT h.ip FROM holds h JOIN machines m ON m.ip = h.ip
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
ORDER BY backlog_gb DESC NULLS LAST, s.ip, s.directory
) s1
UNION ALL
SELECT 'storage' AS report, DATE '2026-12-01' AS report_date, CAST(2 AS INTEGER) AS section_no,
       'nonempty_store_dirs' AS check_name, 'ok' AS severity, [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(directory AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(num_files AS VARCHAR), ''), coalesce(CAST(backlog_gb AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), '')] AS cells
FROM (
SELECT s.ip, s.directory, m.label, s.num_files, s.total_size // 1048576 AS backlog_gb, m.replica
FROM store_dirs s JOIN machines m ON m.ip = s.ip
WHERE s.directory <> '/db/backup/error' AND s.num_files > 0
ORDER BY backlog_gb DESC NULLS LAST, s.ip, s.directory
) s2
UNION ALL
SELECT 'storage' AS report, DATE '2026-12-01' AS report_date, CAST(3 AS INTEGER) AS section_no,
       'store_backlog_for_label' AS check_name, 'ok' AS severity, [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(directory AS VARCHAR), ''), coalesce(CAST(num_files AS VARCHAR), ''), coalesce(CAST(backlog_gb AS VARCHAR), ''), coalesce(CAST(max_gb AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), '')] AS cells
FROM (
SELECT s.ip, m.label, s.directory, s.num_files, s.total_size // 1048576 AS backlog_gb,
       s.max_size // 1048576 AS max_gb, m.replica
FROM store_dirs s JOIN machines m ON m.ip = s.ip
WHERE m.label LIKE 'DB_DLA_%' AND s.directory <> '/db/backup/error'
  AND s.total_size // 1048576 >= 20
ORDER BY backlog_gb DESC NULLS LAST, s.ip, s.directory
) s3
) f
