-- Pull-queue transfer directories over 50,000 bytes.
SELECT t.ip, t.directory, t.size, m.label, m.replica
FROM transfer_dirs t JOIN machines m ON m.ip = t.ip
WHERE t.directory LIKE '/spool/pull_q/%' AND t.size > 50000
