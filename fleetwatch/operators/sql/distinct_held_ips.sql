-- Storage hosts with at least one ticketed database hold.
SELECT DISTINCT h.ip FROM holds h JOIN machines m ON m.ip = h.ip
    WHERE m.role = 'Storage' AND h.action IN ('suspend', 'stop')
    AND regexp_full_match(h.service, 'db.*')
    AND m.label LIKE '%DB%' AND m.label NOT LIKE '%SPARE%'
    AND (h.reason LIKE '%-%')
