-- Per reporting ip: last heartbeat, distinct beats, worst delay.
SELECT ip, max(seen_at) AS last_seen, max(received_at) AS last_received,
       count(DISTINCT seen_at) AS beats,
       max(CAST(trunc((epoch_us(received_at) - epoch_us(seen_at)) / 1000000) AS BIGINT)) AS max_delay_s
FROM heartbeats GROUP BY ip
