-- One row per download host on hold for a reason other than role setup.
SELECT ip, action, service, reason, label, replica, role, status, nwtag
FROM (
  SELECT h.ip, h.action, h.service, h.reason, m.label, m.replica, m.role, m.status, m.nwtag,
         row_number() OVER (PARTITION BY h.ip ORDER BY h.action NULLS LAST, h.service NULLS LAST,
           h.reason NULLS LAST, m.label NULLS LAST, m.replica NULLS LAST, m.role NULLS LAST,
           m.status NULLS LAST, m.nwtag NULLS LAST) AS rn
  FROM holds h JOIN machines m ON m.ip = h.ip
  WHERE m.nwtag = 'PROC::FETCH' AND h.reason NOT LIKE '%RoleSetup%'
) t WHERE rn = 1
