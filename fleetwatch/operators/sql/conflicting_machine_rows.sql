-- Hosts listed more than once, with their distinct statuses.
SELECT ip, count(*) AS rows,
       count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses,
       max(synced_at) AS last_synced
FROM machines GROUP BY ip HAVING count(*) >= 2
