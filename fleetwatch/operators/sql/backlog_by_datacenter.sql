-- Current backlog totals per datacenter and replica.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, directory ORDER BY observed_at DESC NULLS LAST,
             num_files DESC NULLS LAST, total_size DESC NULLS LAST, max_size DESC NULLS LAST) AS rn
    FROM store_dirs) x WHERE rn = 1
), latest_machine AS (
  SELECT ip, label, datacenter, replica, status, role, nwtag, synced_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY synced_at DESC NULLS LAST,
             label NULLS LAST, status NULLS LAST) AS rn FROM machines) x WHERE rn = 1
)
SELECT m.datacenter, m.replica, count(DISTINCT c.ip) AS hosts, count(*) AS dirs,
       CAST(sum(c.total_size) AS BIGINT) AS total_kib,
       CAST(sum(c.total_size) AS BIGINT) // 1048576 AS backlog_gb
FROM cur c JOIN latest_machine m ON m.ip = c.ip
GROUP BY m.datacenter, m.replica
