-- One row per directory and observation time, under the UTC day of that time.
SELECT CAST(make_timestamp(observed_at * 1000000) AS DATE) AS day, ip, directory, num_files, total_size,
       max_size, observed_at, received_at
FROM store_dirs
QUALIFY row_number() OVER (PARTITION BY ip, directory, observed_at ORDER BY received_at DESC NULLS LAST,
  total_size DESC NULLS LAST, num_files DESC NULLS LAST, max_size DESC NULLS LAST) = 1
