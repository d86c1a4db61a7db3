-- Per known host: transfer queues and rows over the limit.
WITH latest_machine AS (
  SELECT ip, label, datacenter, replica, status, role, nwtag, synced_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY synced_at DESC NULLS LAST,
             label NULLS LAST, status NULLS LAST) AS rn FROM machines) x WHERE rn = 1
)
SELECT t.ip, m.label, m.replica, count(DISTINCT t.directory) AS queues,
       CAST(sum(t.size) AS BIGINT) AS total_size, max(t.size) AS max_size,
       count(*) FILTER (WHERE t.size > 50000) AS over_limit
FROM transfer_dirs t JOIN latest_machine m ON m.ip = t.ip
GROUP BY t.ip, m.label, m.replica
