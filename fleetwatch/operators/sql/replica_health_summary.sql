-- Per replica of the latest host rows: hosts, hosts without any heartbeat, hosts with a
-- ticketed database hold, and the current directories (latest observation each, error
-- folder left out), those of 20 GB or more, and their total backlog in GB.
WITH hosts AS (
  SELECT ip, replica FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY synced_at DESC NULLS LAST,
             label NULLS LAST, status NULLS LAST, datacenter NULLS LAST, replica NULLS LAST,
             role NULLS LAST, nwtag NULLS LAST) AS rn FROM machines) x WHERE rn = 1
), reporting AS (
  SELECT DISTINCT ip FROM heartbeats
), held AS (
  SELECT DISTINCT h.ip FROM holds h JOIN machines m ON m.ip = h.ip
  WHERE m.role = 'Storage' AND h.action IN ('suspend', 'stop')
    AND regexp_full_match(h.service, 'db.*')
    AND m.label LIKE '%DB%' AND m.label NOT LIKE '%SPARE%'
    AND h.reason LIKE '%-%'
), cur AS (
  SELECT ip, directory, total_size FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, directory ORDER BY observed_at DESC NULLS LAST,
             num_files DESC NULLS LAST, total_size DESC NULLS LAST) AS rn FROM store_dirs) x
  WHERE rn = 1 AND directory <> '/db/backup/error'
), backlog AS (
  SELECT ip, count(*) AS dirs, count(*) FILTER (WHERE total_size >= 20 * 1048576) AS over_limit,
         sum(total_size) AS kib
  FROM cur GROUP BY ip
)
SELECT h.replica, count(*) AS hosts,
       count(*) FILTER (WHERE r.ip IS NULL) AS silent_hosts,
       count(*) FILTER (WHERE hd.ip IS NOT NULL) AS held_hosts,
       CAST(coalesce(sum(b.dirs), 0) AS BIGINT) AS dirs,
       CAST(coalesce(sum(b.over_limit), 0) AS BIGINT) AS dirs_over_limit,
       CAST(coalesce(sum(b.kib), 0) AS BIGINT) // 1048576 AS backlog_gb
FROM hosts h
LEFT JOIN reporting r ON r.ip = h.ip
LEFT JOIN held hd ON hd.ip = h.ip
LEFT JOIN backlog b ON b.ip = h.ip
GROUP BY h.replica
