-- Per data day: files, files after the following day, worst lag.
SELECT day, count(*) AS files,
       count(*) FILTER (WHERE arrived_at >= CAST(day + INTERVAL 2 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_files,
       max(CAST(trunc((epoch_us(arrived_at) - epoch_us(CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC')) / 1000000) AS BIGINT)) AS max_lag_s
FROM arrivals GROUP BY day
