-- Holds per service and action.
SELECT service, action, count(*) AS holds, count(DISTINCT ip) AS hosts,
       count(*) FILTER (WHERE reason IS NULL OR regexp_full_match(reason, '\s*')) AS no_reason
FROM holds GROUP BY service, action
