-- Per observation day: rows, rows received over an hour late, worst delay.
SELECT CAST(make_timestamp(observed_at * 1000000) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(floor(epoch(received_at)) AS BIGINT) - observed_at > 3600) AS late_rows,
       max(CAST(floor(epoch(received_at)) AS BIGINT) - observed_at) AS max_delay_s
FROM store_dirs GROUP BY 1
