-- Holds taking a storage host's database service out for a ticketed reason.
SELECT h.ip, h.action, h.service, h.reason, h.held_at, m.label
FROM holds h JOIN machines m ON m.ip = h.ip
WHERE m.role = 'Storage' AND h.action IN ('suspend', 'stop')
    AND regexp_full_match(h.service, 'db.*')
    AND m.label LIKE '%DB%' AND m.label NOT LIKE '%SPARE%'
    AND (h.reason LIKE '%-%')
