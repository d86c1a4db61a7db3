-- One host row per ip from its latest sync.
WITH latest_machine AS (
  SELECT ip, label, datacenter, replica, status, role, nwtag, synced_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY synced_at DESC NULLS LAST,
             label NULLS LAST, status NULLS LAST) AS rn FROM machines) x WHERE rn = 1
)
SELECT * FROM latest_machine
