-- Per directory and UTC observation day: rows, smallest and largest backlog in GB,
-- whether every row that day held at least 20 GB, and the directory's count of such days.
WITH daily AS (
  SELECT ip, directory, CAST(make_timestamp(observed_at * 1000000) AS DATE) AS day,
         count(*) AS observations, count(total_size) AS sized,
         min(total_size) AS min_kib, max(total_size) AS max_kib
  FROM store_dirs GROUP BY 1, 2, 3
), flagged AS (
  SELECT *, coalesce(sized = observations AND min_kib >= 20 * 1048576, false) AS stayed_over
  FROM daily
)
SELECT ip, directory, day, observations, min_kib // 1048576 AS min_gb, max_kib // 1048576 AS max_gb,
       stayed_over,
       CAST(sum(CAST(stayed_over AS BIGINT)) OVER (PARTITION BY ip, directory) AS BIGINT) AS days_over
FROM flagged
