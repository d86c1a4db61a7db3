-- Processing hosts with no install record, in regions where some host has one.
SELECT m.ip, m.label, m.datacenter, m.replica, m.status, m.role, m.nwtag
FROM machine_regions r
JOIN machines m ON m.ip = r.ip
WHERE NOT EXISTS (SELECT 1 FROM installs i WHERE i.ip = r.ip)
  AND r.region IN (SELECT r2.region FROM machine_regions r2
                   WHERE r2.region IS NOT NULL
                     AND EXISTS (SELECT 1 FROM installs i2 WHERE i2.ip = r2.ip))
  AND m.nwtag LIKE '%PROC%'
  AND m.status <> 'INACTIVE'
