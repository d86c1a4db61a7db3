-- First and last data day of each series, active days, files.
SELECT series, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
       count(*) AS files
FROM arrivals GROUP BY series
