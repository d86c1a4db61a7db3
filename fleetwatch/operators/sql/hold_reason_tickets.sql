-- Tickets named in hold reasons (any letter case), per ticket: holds naming it,
-- distinct hosts and services, first and last hold time.
WITH named AS (
  SELECT ip, service, held_at,
         unnest(list_distinct(regexp_extract_all(reason, '(?i)ticket-([0-9]+)', 1))) AS number
  FROM holds WHERE reason IS NOT NULL
)
SELECT 'TICKET-' || number AS ticket, count(*) AS holds, count(DISTINCT ip) AS hosts,
       count(DISTINCT service) AS services, min(held_at) AS first_held_at,
       max(held_at) AS last_held_at
FROM named GROUP BY 1
