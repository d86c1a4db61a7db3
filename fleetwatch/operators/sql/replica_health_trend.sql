-- replica_health_summary for each day from 2026-11-01 to 2026-11-30, each day over the facts
-- timestamped before the end of that day (UTC).
WITH days AS (
  SELECT DATE '2026-11-01' + CAST(i AS INTEGER) AS day,
         TIMESTAMPTZ '2026-11-02 00:00:00+00' + to_days(CAST(i AS INTEGER)) AS cut
  FROM range(0, 30) t(i)
), m AS (
  SELECT d.day, x.* FROM machines x JOIN days d ON x.synced_at < d.cut
), hosts AS (
  SELECT day, ip, replica FROM (
    SELECT *, row_number() OVER (PARTITION BY day, ip ORDER BY synced_at DESC NULLS LAST,
             label NULLS LAST, status NULLS LAST, datacenter NULLS LAST, replica NULLS LAST,
             role NULLS LAST, nwtag NULLS LAST) AS rn FROM m) x WHERE rn = 1
), reporting AS (
  SELECT DISTINCT d.day, h.ip FROM heartbeats h JOIN days d ON h.seen_at < d.cut
), held AS (
  SELECT DISTINCT mm.day, h.ip FROM holds h JOIN m mm ON mm.ip = h.ip
  JOIN days d ON d.day = mm.day AND h.held_at < d.cut
  WHERE mm.role = 'Storage' AND h.action IN ('suspend', 'stop')
    AND regexp_full_match(h.service, 'db.*')
    AND mm.label LIKE '%DB%' AND mm.label NOT LIKE '%SPARE%'
    AND h.reason LIKE '%-%'
), cur AS (
  SELECT day, ip, directory, total_size FROM (
    SELECT d.day, s.*, row_number() OVER (PARTITION BY d.day, s.ip, s.directory
             ORDER BY s.observed_at DESC NULLS LAST, s.num_files DESC NULLS LAST,
             s.total_size DESC NULLS LAST) AS rn
    FROM store_dirs s JOIN days d ON s.observed_at < epoch(d.cut)) x
  WHERE rn = 1 AND directory <> '/db/backup/error'
), backlog AS (
  SELECT day, ip, count(*) AS dirs, count(*) FILTER (WHERE total_size >= 20 * 1048576) AS over_limit,
         sum(total_size) AS kib
  FROM cur GROUP BY day, ip
)
SELECT h.day, h.replica, count(*) AS hosts,
       count(*) FILTER (WHERE r.ip IS NULL) AS silent_hosts,
       count(*) FILTER (WHERE hd.ip IS NOT NULL) AS held_hosts,
       CAST(coalesce(sum(b.dirs), 0) AS BIGINT) AS dirs,
       CAST(coalesce(sum(b.over_limit), 0) AS BIGINT) AS dirs_over_limit,
       CAST(coalesce(sum(b.kib), 0) AS BIGINT) // 1048576 AS backlog_gb
FROM hosts h
LEFT JOIN reporting r ON r.ip = h.ip AND r.day = h.day
LEFT JOIN held hd ON hd.ip = h.ip AND hd.day = h.day
LEFT JOIN backlog b ON b.ip = h.ip AND b.day = h.day
GROUP BY h.day, h.replica
