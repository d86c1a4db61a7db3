-- Runs of successive observation times with a backlog of 20 GB or more, per directory.
WITH times AS (
  SELECT ip, directory, observed_at, max(total_size) // 1048576 AS gb
  FROM store_dirs WHERE directory <> '/db/backup/error' AND total_size IS NOT NULL
  GROUP BY 1, 2, 3
), numbered AS (
  SELECT *, lead(observed_at) OVER d AS next_at,
         row_number() OVER d - row_number() OVER (PARTITION BY ip, directory, gb >= 20 ORDER BY observed_at) AS run
  FROM times WINDOW d AS (PARTITION BY ip, directory ORDER BY observed_at)
), runs AS (
  SELECT ip, directory, min(observed_at) AS started_at, max(observed_at) AS last_at,
         arg_max(coalesce(next_at, -1), observed_at) AS next_at, count(*) AS observations, max(gb) AS peak_gb
  FROM numbered WHERE gb >= 20 GROUP BY ip, directory, run
)
SELECT ip, directory, started_at, last_at, nullif(next_at, -1) AS cleared_at, observations, peak_gb,
       CASE WHEN peak_gb >= 80 THEN 'critical' WHEN peak_gb > 40 THEN 'warning' ELSE 'ok' END AS severity
FROM runs
