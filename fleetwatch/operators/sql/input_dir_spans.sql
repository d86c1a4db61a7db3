-- Whole hours between oldest and newest file, and size in MB.
SELECT ip, directory, (latest_ts - oldest_ts) // 3600 AS span_hours, total_size // 1000000 AS size_mb
FROM input_dirs
