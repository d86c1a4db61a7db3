-- Per package: known hosts having it, first and last install.
SELECT package, count(DISTINCT ip) AS hosts, min(installed_at) AS first_installed,
       max(installed_at) AS last_installed
FROM installs i WHERE EXISTS (SELECT 1 FROM machines m WHERE m.ip = i.ip)
GROUP BY package
