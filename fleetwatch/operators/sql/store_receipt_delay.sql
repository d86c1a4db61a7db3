-- Seconds between each observation and its receipt.
SELECT ip, directory, observed_at, CAST(floor(epoch(received_at)) AS BIGINT) AS received_s,
       CAST(floor(epoch(received_at)) AS BIGINT) - observed_at AS delay_s
FROM store_dirs
