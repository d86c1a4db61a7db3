-- Per inbound directory path: hosts, rows, files and bytes.
SELECT directory, count(DISTINCT ip) AS hosts, count(*) AS rows,
       CAST(sum(num_files) AS BIGINT) AS files, CAST(sum(total_size) AS BIGINT) AS bytes
FROM input_dirs GROUP BY directory
