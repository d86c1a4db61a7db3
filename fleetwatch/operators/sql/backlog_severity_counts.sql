-- Storage observations per severity band.
SELECT severity, count(*) AS rows FROM (
  SELECT CASE WHEN total_size // 1048576 >= 80 THEN 'critical'
              WHEN total_size // 1048576 > 40 THEN 'warning' ELSE 'ok' END AS severity
  FROM store_dirs) t
GROUP BY severity
