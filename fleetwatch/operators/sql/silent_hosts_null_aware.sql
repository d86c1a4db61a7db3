-- Host rows absent from heartbeats under NOT IN rules.
SELECT m.ip, m.label, m.status FROM machines m
WHERE m.ip NOT IN (SELECT b.ip FROM heartbeats b)
