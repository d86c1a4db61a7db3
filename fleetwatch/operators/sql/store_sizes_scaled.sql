-- Each storage observation's sizes in whole GB.
SELECT ip, directory, observed_at, total_size // 1048576 AS backlog_gb, max_size // 1048576 AS max_gb
FROM store_dirs
