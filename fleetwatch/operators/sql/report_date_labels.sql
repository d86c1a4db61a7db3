-- The subject and file labels of each data day.
SELECT day, strftime(day, '%d %b %Y') AS subject, strftime(day, '%Y-%m-%d') AS file_label
FROM (SELECT DISTINCT day FROM arrivals) t
