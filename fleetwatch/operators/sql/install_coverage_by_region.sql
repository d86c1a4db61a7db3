-- Per region: hosts, and hosts with any install record.
SELECT r.region, count(DISTINCT r.ip) AS hosts,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM installs i WHERE i.ip = r.ip) THEN r.ip END) AS installed
FROM machine_regions r GROUP BY r.region
