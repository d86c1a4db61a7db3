-- Storage directories holding at least one file.
SELECT s.ip, s.directory, m.label, s.num_files, s.total_size // 1048576 AS backlog_gb, m.replica
FROM store_dirs s JOIN machines m ON m.ip = s.ip
WHERE s.directory <> '/db/backup/error' AND s.num_files > 0
ORDER BY backlog_gb DESC NULLS LAST, s.ip, s.directory
