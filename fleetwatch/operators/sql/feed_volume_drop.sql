-- Days whose bytes fall more than 50 percent under the median of the series'
-- previous 7 calendar days (absent days hold 0 bytes), up to 2026-11-30.
WITH daily AS (
  SELECT series, day, CAST(coalesce(sum(file_bytes), 0) AS BIGINT) AS bytes
  FROM arrivals GROUP BY series, day
), span AS (
  SELECT series, min(day) AS first_day, DATE '2026-11-30' AS last_day FROM daily
  WHERE day <= DATE '2026-11-30' GROUP BY series
), cal AS (
  SELECT series, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
), filled AS (
  SELECT c.series, c.day, c.first_day, coalesce(d.bytes, 0) AS bytes
  FROM cal c LEFT JOIN daily d ON d.series = c.series AND d.day = c.day
), scored AS (
  SELECT *, median(bytes) OVER (PARTITION BY series ORDER BY day
                                RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
            AS prior_median
  FROM filled
)
SELECT series, day, bytes, CAST(prior_median AS BIGINT) AS prior_median
FROM scored
WHERE day - first_day >= 7 AND bytes * 100 < prior_median * 50
