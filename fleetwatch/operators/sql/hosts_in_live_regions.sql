-- Region rows whose region has a host with an install record.
SELECT r.ip, r.region FROM machine_regions r
WHERE r.region IN (SELECT r2.region FROM machine_regions r2
                   WHERE EXISTS (SELECT 1 FROM installs i WHERE i.ip = r2.ip))
