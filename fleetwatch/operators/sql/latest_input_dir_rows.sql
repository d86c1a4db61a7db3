-- One whole input_dirs row per (ip, directory), the one with the oldest file.
SELECT ip, directory, num_files, total_size, oldest_ts, latest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY ip, directory ORDER BY oldest_ts NULLS LAST,
           latest_ts DESC NULLS LAST, total_size DESC NULLS LAST, num_files DESC NULLS LAST) AS rn
  FROM input_dirs) t WHERE rn = 1
