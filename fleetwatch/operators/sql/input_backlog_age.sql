-- Hours since the oldest waiting file of each inbound directory on download hosts, at 2026-11-30.
WITH latest AS (
  SELECT * FROM input_scans WHERE observed_at <= epoch(TIMESTAMP '2026-11-30 00:00:00')
  QUALIFY row_number() OVER (PARTITION BY ip, directory ORDER BY observed_at DESC, oldest_ts NULLS LAST,
    num_files DESC NULLS LAST, total_size DESC NULLS LAST, latest_ts DESC NULLS LAST) = 1
)
SELECT ip, directory, observed_at, num_files, total_size, oldest_ts,
       CASE WHEN num_files = 0 THEN NULL
            ELSE CAST(trunc((epoch(TIMESTAMP '2026-11-30 00:00:00') - oldest_ts) / 3600) AS BIGINT) END AS age_hours
FROM latest WHERE ip IN (SELECT ip FROM machines WHERE nwtag = 'PROC::FETCH')
