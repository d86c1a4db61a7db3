-- Backlog change between each directory's first and last observation.
WITH per AS (
  SELECT ip, directory, min(observed_at) AS first_at, max(observed_at) AS last_at,
         count(DISTINCT observed_at) AS observations
  FROM store_dirs GROUP BY ip, directory
), f AS (
  SELECT s.ip, s.directory, max(s.total_size) AS first_kib
  FROM store_dirs s JOIN per p ON p.ip = s.ip AND p.directory = s.directory AND s.observed_at = p.first_at
  GROUP BY s.ip, s.directory
), l AS (
  SELECT s.ip, s.directory, max(s.total_size) AS last_kib
  FROM store_dirs s JOIN per p ON p.ip = s.ip AND p.directory = s.directory AND s.observed_at = p.last_at
  GROUP BY s.ip, s.directory
)
SELECT p.ip, p.directory, p.first_at, p.last_at, p.observations, f.first_kib, l.last_kib,
       l.last_kib - f.first_kib AS growth_kib
FROM per p JOIN f ON f.ip = p.ip AND f.directory = p.directory
JOIN l ON l.ip = p.ip AND l.directory = p.directory
