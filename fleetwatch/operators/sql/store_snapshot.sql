-- Latest observed state of each storage directory, with the host's replica.
SELECT ip, observed_at, directory, num_files, total_size, max_size, replica FROM (
  SELECT s.ip, s.observed_at, s.directory, s.num_files, s.total_size, s.max_size, m.replica,
         row_number() OVER (PARTITION BY s.ip, s.directory ORDER BY s.observed_at DESC NULLS LAST,
           s.num_files DESC NULLS LAST, s.total_size DESC NULLS LAST, s.max_size DESC NULLS LAST,
           m.replica NULLS LAST) AS rn
  FROM store_dirs s JOIN machines m ON m.ip = s.ip
) t WHERE rn = 1
ORDER BY num_files DESC NULLS LAST, ip, directory
