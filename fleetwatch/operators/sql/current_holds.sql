-- Latest action per host service, and whether it is held.
SELECT ip, service, action, reason, held_at, action IN ('suspend', 'stop') AS held FROM (
  SELECT *, row_number() OVER (PARTITION BY ip, service ORDER BY held_at DESC NULLS LAST,
           action NULLS LAST, reason NULLS LAST) AS rn FROM holds) t WHERE rn = 1
