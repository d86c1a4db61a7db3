-- Files waiting in outgoing fetch directories, per replica.
SELECT m.replica, CAST(sum(d.num_files) AS BIGINT) AS num_files
FROM input_dirs d JOIN machines m ON m.ip = d.ip
WHERE d.directory LIKE '%/fetch/outgoing/%'
GROUP BY m.replica
