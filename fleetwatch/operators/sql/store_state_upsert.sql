-- Latest state of each storage directory.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, directory ORDER BY observed_at DESC NULLS LAST,
             num_files DESC NULLS LAST, total_size DESC NULLS LAST, max_size DESC NULLS LAST,
             received_at DESC NULLS LAST) AS rn
    FROM store_dirs) x WHERE rn = 1
)
SELECT ip, directory, num_files, total_size, max_size, observed_at, received_at FROM cur
