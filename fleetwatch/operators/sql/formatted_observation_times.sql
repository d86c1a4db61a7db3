-- Report text of each distinct observation time (UTC, 12-hour clock).
SELECT observed_at, strftime(make_timestamp(observed_at * 1000000), '%d-%b-%Y %I:%M:%S %p') AS shown
FROM (SELECT DISTINCT observed_at FROM store_dirs) t
