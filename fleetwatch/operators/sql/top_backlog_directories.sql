-- The 20 directories with the largest current backlog.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, directory ORDER BY observed_at DESC NULLS LAST,
             num_files DESC NULLS LAST, total_size DESC NULLS LAST, max_size DESC NULLS LAST) AS rn
    FROM store_dirs) x WHERE rn = 1
)
SELECT CAST(rk AS INTEGER) AS rank, ip, directory, total_size, observed_at FROM (
  SELECT *, row_number() OVER (ORDER BY total_size DESC NULLS LAST, ip, directory) AS rk FROM cur) t
WHERE rk <= 20
