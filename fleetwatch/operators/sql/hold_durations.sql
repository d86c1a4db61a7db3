-- How long each distinct suspend or stop lasted until the next resume.
WITH d AS (SELECT DISTINCT ip, service, action, reason, held_at FROM holds)
SELECT h.ip, h.service, h.action, h.reason, h.held_at,
       (SELECT min(r.held_at) FROM d r WHERE r.action = 'resume' AND r.ip = h.ip
          AND r.service = h.service AND r.held_at > h.held_at) AS resumed_at,
       CAST(trunc((epoch_us((SELECT min(r.held_at) FROM d r WHERE r.action = 'resume' AND r.ip = h.ip
          AND r.service = h.service AND r.held_at > h.held_at)) - epoch_us(h.held_at)) / 1000000) AS BIGINT) AS duration_s
FROM d h WHERE h.action IN ('suspend', 'stop')
