-- Hosts per agent version, by each host's latest heartbeat.
SELECT agent_version, count(*) AS hosts FROM (
  SELECT ip, agent_version, row_number() OVER (PARTITION BY ip ORDER BY seen_at DESC NULLS LAST,
           received_at DESC NULLS LAST, agent_version DESC NULLS LAST) AS rn
  FROM heartbeats) t WHERE rn = 1
GROUP BY agent_version
