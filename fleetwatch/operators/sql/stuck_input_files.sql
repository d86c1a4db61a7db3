-- Files that scan after scan found as their directory's oldest for over four hours, and when they left.
WITH scans AS (
  SELECT * FROM input_scans
  WHERE NOT contains(directory, '/done/') AND directory <> '/data/logs/'
    AND NOT suffix(directory, 'work/') AND NOT suffix(directory, 'index/')
), files AS (
  SELECT ip, directory, oldest_ts, min(observed_at) AS first_scan_at, max(observed_at) AS last_scan_at,
         count(DISTINCT observed_at) AS scans,
         CAST(trunc((max(observed_at) - oldest_ts) / 3600) AS BIGINT) AS waited_hours
  FROM scans WHERE num_files IS DISTINCT FROM 0 AND oldest_ts IS NOT NULL
  GROUP BY ip, directory, oldest_ts
)
SELECT f.*,
       (SELECT min(s.observed_at) FROM scans s
        WHERE s.ip = f.ip AND s.directory = f.directory AND s.observed_at > f.last_scan_at
          AND (s.num_files = 0 OR s.oldest_ts > f.oldest_ts)) AS released_at,
       CASE WHEN waited_hours >= 20 THEN 'critical' WHEN waited_hours > 10 THEN 'warning' ELSE 'ok' END AS severity
FROM files f WHERE scans > 1 AND waited_hours > 4
