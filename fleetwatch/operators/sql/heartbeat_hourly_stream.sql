-- Distinct beats and last receipt per (ip, UTC hour).
SELECT ip, date_trunc('hour', seen_at) AS hour, count(DISTINCT seen_at) AS beats,
       max(received_at) AS last_received
FROM heartbeats GROUP BY 1, 2
