-- Storage report findings new on 2026-11-30 or gone since 2026-11-29, each day's report
-- built from the facts timestamped before the end of that day; findings compared as bags.
WITH days(d, cut) AS (
  VALUES (DATE '2026-11-29', TIMESTAMPTZ '2026-11-30 00:00:00+00'),
         (DATE '2026-11-30', TIMESTAMPTZ '2026-12-01 00:00:00+00')
), m AS (
  SELECT days.d, machines.* FROM machines JOIN days ON machines.synced_at < days.cut
), s AS (
  SELECT days.d, store_dirs.* FROM store_dirs JOIN days ON store_dirs.observed_at < epoch(days.cut)
), h AS (
  SELECT days.d, holds.* FROM holds JOIN days ON holds.held_at < days.cut
), held AS (
  SELECT DISTINCT h.d, h.ip FROM h JOIN m ON m.ip = h.ip AND m.d = h.d
  WHERE m.role = 'Storage' AND h.action IN ('suspend', 'stop')
    AND regexp_full_match(h.service, 'db.*')
    AND m.label LIKE '%DB%' AND m.label NOT LIKE '%SPARE%'
    AND h.reason LIKE '%-%'
), backlog AS (
  SELECT s.d, s.ip, s.directory, m.label, s.num_files, s.total_size // 1048576 AS backlog_gb, m.replica,
         CASE WHEN s.total_size // 1048576 >= 80 THEN 'critical'
              WHEN s.total_size // 1048576 > 40 THEN 'warning' ELSE 'ok' END AS severity
  FROM s JOIN m ON m.ip = s.ip AND m.d = s.d
  WHERE s.directory <> '/db/backup/error' AND s.total_size // 1048576 >= 20
    AND m.label NOT LIKE '%SPARE%' AND m.status <> 'INACTIVE'
    AND NOT EXISTS (SELECT 1 FROM held WHERE held.ip = s.ip AND held.d = s.d)
), nonempty AS (
  SELECT s.d, s.ip, s.directory, m.label, s.num_files, s.total_size // 1048576 AS backlog_gb, m.replica
  FROM s JOIN m ON m.ip = s.ip AND m.d = s.d
  WHERE s.directory <> '/db/backup/error' AND s.num_files > 0
), for_label AS (
  SELECT s.d, s.ip, m.label, s.directory, s.num_files, s.total_size // 1048576 AS backlog_gb,
         s.max_size // 1048576 AS max_gb, m.replica
  FROM s JOIN m ON m.ip = s.ip AND m.d = s.d
  WHERE m.label LIKE 'DB_DLA_%' AND s.directory <> '/db/backup/error' AND s.total_size // 1048576 >= 20
), findings AS (
  SELECT d, 'storage' AS report, CAST(1 AS INTEGER) AS section_no, 'store_backlog' AS check_name, severity,
         [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(directory AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(num_files AS VARCHAR), ''), coalesce(CAST(backlog_gb AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), ''), coalesce(CAST(severity AS VARCHAR), '')] AS cells
  FROM backlog
  UNION ALL
  SELECT d, 'storage', CAST(2 AS INTEGER), 'nonempty_store_dirs', 'ok',
         [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(directory AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(num_files AS VARCHAR), ''), coalesce(CAST(backlog_gb AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), '')]
  FROM nonempty
  UNION ALL
  SELECT d, 'storage', CAST(3 AS INTEGER), 'store_backlog_for_label', 'ok',
         [coalesce(CAST(ip AS VARCHAR), ''), coalesce(CAST(label AS VARCHAR), ''), coalesce(CAST(directory AS VARCHAR), ''), coalesce(CAST(num_files AS VARCHAR), ''), coalesce(CAST(backlog_gb AS VARCHAR), ''), coalesce(CAST(max_gb AS VARCHAR), ''), coalesce(CAST(replica AS VARCHAR), '')]
  FROM for_label
), net AS (
  SELECT report, section_no, check_name, severity, cells,
         sum(CASE WHEN d = DATE '2026-11-30' THEN 1 ELSE -1 END) AS n
  FROM findings GROUP BY report, section_no, check_name, severity, cells
  HAVING sum(CASE WHEN d = DATE '2026-11-30' THEN 1 ELSE -1 END) <> 0
)
SELECT report, previous_date, report_date, section_no, check_name, severity, change, cells
FROM (
  SELECT report, DATE '2026-11-29' AS previous_date, DATE '2026-11-30' AS report_date, section_no,
         check_name, severity, CASE WHEN n > 0 THEN 'new' ELSE 'resolved' END AS change, cells,
         unnest(range(CAST(abs(n) AS BIGINT))) AS copy_no
  FROM net
)
