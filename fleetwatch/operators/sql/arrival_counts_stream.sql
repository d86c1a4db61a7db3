-- Files and bytes per series and data day.
SELECT series, day, count(*) AS files, CAST(sum(file_bytes) AS BIGINT) AS bytes
FROM arrivals GROUP BY series, day
