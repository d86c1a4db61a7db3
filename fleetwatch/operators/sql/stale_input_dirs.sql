-- Large inbound backlogs spanning more than four hours on active download hosts.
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
