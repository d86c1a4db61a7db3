-- The gap job with a baseline, a percentage and a limit: for series matching ma.*.*, days
-- of the 15 ending 2026-11-30 that are missing (while the 15-day baseline before the window
-- has rows) or more than 15 percent under the baseline's daily mean, for the 100 series with
-- the most flagged days (then the largest total shortfall, then the name), ranked from 1.
WITH watched AS (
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
), baseline AS (
  SELECT series, count(*) AS baseline_total FROM arrivals
  WHERE regexp_full_match(series, 'ma\..*\..*', 's')
    AND day BETWEEN DATE '2026-11-01' AND DATE '2026-11-15'
  GROUP BY series
), flagged AS (
  SELECT f.series, f.day, f.n, CAST(coalesce(b.baseline_total, 0) AS BIGINT) AS baseline_total
  FROM filled f LEFT JOIN baseline b ON b.series = f.series
), kinds AS (
  SELECT *, CASE WHEN n = 0 AND baseline_total > 0 THEN 'missing'
                 WHEN n * 15 * 100 < baseline_total * 85 THEN 'low' END AS kind,
         greatest(baseline_total - n * 15, 0) AS shortfall
  FROM flagged
), kept AS (
  SELECT * FROM kinds WHERE kind IS NOT NULL
), per_series AS (
  SELECT series, count(*) AS flagged_days, CAST(sum(shortfall) AS BIGINT) AS total_shortfall
  FROM kept GROUP BY series
), ranked AS (
  SELECT series, flagged_days,
         row_number() OVER (ORDER BY flagged_days DESC, total_shortfall DESC, series) AS series_rank
  FROM per_series
)
SELECT CAST(r.series_rank AS INTEGER) AS series_rank, k.series, k.day, k.n, k.baseline_total,
       CAST(15 AS INTEGER) AS baseline_days, r.flagged_days, k.kind
FROM kept k JOIN ranked r ON r.series = k.series
