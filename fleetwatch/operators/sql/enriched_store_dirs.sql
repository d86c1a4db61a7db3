-- Every storage observation with its host's label, replica and status.
SELECT s.ip, s.directory, s.num_files, s.total_size, s.max_size, s.observed_at, s.received_at,
       m.label, m.replica, m.status
FROM store_dirs s JOIN machines m ON m.ip = s.ip
