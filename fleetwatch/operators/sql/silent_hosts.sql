-- Host rows whose ip sent no heartbeat.
SELECT m.ip, m.label, m.status FROM machines m
WHERE NOT EXISTS (SELECT 1 FROM heartbeats b WHERE b.ip = m.ip)
