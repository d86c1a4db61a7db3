-- Per fact table: rows and distinct ips unknown to the host table.
SELECT 'machine_regions' AS table_name, count(*) AS rows, count(DISTINCT ip) AS ips FROM machine_regions f WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.ip = f.ip)
UNION ALL
SELECT 'installs' AS table_name, count(*) AS rows, count(DISTINCT ip) AS ips FROM installs f WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.ip = f.ip)
UNION ALL
SELECT 'heartbeats' AS table_name, count(*) AS rows, count(DISTINCT ip) AS ips FROM heartbeats f WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.ip = f.ip)
UNION ALL
SELECT 'holds' AS table_name, count(*) AS rows, count(DISTINCT ip) AS ips FROM holds f WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.ip = f.ip)
UNION ALL
SELECT 'input_dirs' AS table_name, count(*) AS rows, count(DISTINCT ip) AS ips FROM input_dirs f WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.ip = f.ip)
UNION ALL
SELECT 'daily_transfers' AS table_name, count(*) AS rows, count(DISTINCT ip) AS ips FROM daily_transfers f WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.ip = f.ip)
UNION ALL
SELECT 'transfer_dirs' AS table_name, count(*) AS rows, count(DISTINCT ip) AS ips FROM transfer_dirs f WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.ip = f.ip)
UNION ALL
SELECT 'store_dirs' AS table_name, count(*) AS rows, count(DISTINCT ip) AS ips FROM store_dirs f WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.ip = f.ip)
