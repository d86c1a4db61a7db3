-- Rows read and declared columns per raw table.
SELECT 'machines' AS table_name, count(*) AS rows, CAST(8 AS INTEGER) AS columns FROM machines
UNION ALL
SELECT 'machine_regions' AS table_name, count(*) AS rows, CAST(2 AS INTEGER) AS columns FROM machine_regions
UNION ALL
SELECT 'installs' AS table_name, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM installs
UNION ALL
SELECT 'heartbeats' AS table_name, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM heartbeats
UNION ALL
SELECT 'holds' AS table_name, count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM holds
UNION ALL
SELECT 'input_dirs' AS table_name, count(*) AS rows, CAST(6 AS INTEGER) AS columns FROM input_dirs
UNION ALL
SELECT 'daily_transfers' AS table_name, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM daily_transfers
UNION ALL
SELECT 'transfer_dirs' AS table_name, count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM transfer_dirs
UNION ALL
SELECT 'store_dirs' AS table_name, count(*) AS rows, CAST(7 AS INTEGER) AS columns FROM store_dirs
UNION ALL
SELECT 'arrivals' AS table_name, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM arrivals
UNION ALL
SELECT 'result_dumps' AS table_name, count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM result_dumps
