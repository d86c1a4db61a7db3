-- The data_gaps rows stored under their as-of date.
SELECT DATE '2026-11-30' AS as_of, * FROM (WITH watched AS (
  SELECT DISTINCT series FROM arrivals
  WHERE regexp_full_match(series, 'ma\..*\..*', 's') AND day <= DATE '2026-11-30'
), cal AS (
  SELECT w.series, CAST(d AS DATE) AS day
  FROM watched w, range(DATE '2026-11-16', DATE '2026-12-01', INTERVAL 1 DAY) t(d)
), counts AS (
  SELECT series, day, count(*) AS n FROM arrivals
  WHERE day BETWEEN DATE '2026-11-16' AND DATE '2026-11-30'
  GROUP BY series, day
), filled AS (
  SELECT c.series, c.day, CAST(coalesce(n.n, 0) AS BIGINT) AS n
  FROM cal c LEFT JOIN counts n ON n.series = c.series AND n.day = c.day
), totals AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY series) AS BIGINT) AS window_total FROM filled
)
SELECT series, day, n, window_total,
       CASE WHEN n = 0 THEN 'missing' ELSE 'low' END AS kind
FROM totals
WHERE n = 0 OR n * 15 * 100 < window_total * 75
) g
