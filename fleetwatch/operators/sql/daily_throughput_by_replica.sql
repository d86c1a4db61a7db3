-- Files received and sent yesterday, per replica.
SELECT m.replica, CAST(sum(t.num_input_files) AS BIGINT) AS in_files,
       CAST(sum(t.num_output_files) AS BIGINT) AS out_files
FROM daily_transfers t JOIN machines m ON m.ip = t.ip
GROUP BY m.replica
