-- Backlogs of 20 GB or more on the DB_DLA_ host class.
SELECT s.ip, m.label, s.directory, s.num_files, s.total_size // 1048576 AS backlog_gb,
       s.max_size // 1048576 AS max_gb, m.replica
FROM store_dirs s JOIN machines m ON m.ip = s.ip
WHERE m.label LIKE 'DB_DLA_%' AND s.directory <> '/db/backup/error'
  AND s.total_size // 1048576 >= 20
ORDER BY backlog_gb DESC NULLS LAST, s.ip, s.directory
