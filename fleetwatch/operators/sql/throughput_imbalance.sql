-- Known hosts receiving over 100 more files than they sent.
WITH latest_machine AS (
  SELECT ip, label, datacenter, replica, status, role, nwtag, synced_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY synced_at DESC NULLS LAST,
             label NULLS LAST, status NULLS LAST) AS rn FROM machines) x WHERE rn = 1
)
SELECT t.ip, m.label, m.replica, t.in_files, t.out_files, t.in_files - t.out_files AS gap
FROM (SELECT ip, CAST(sum(num_input_files) AS BIGINT) AS in_files,
             CAST(sum(num_output_files) AS BIGINT) AS out_files
      FROM daily_transfers GROUP BY ip) t
JOIN latest_machine m ON m.ip = t.ip
WHERE t.in_files - t.out_files > 100
