-- Pricing rules replayed before every month of every series, against the month's average.
WITH days AS (
  SELECT currency, series_key, time_period, obs_value FROM daily_rates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY currency, series_key, time_period ORDER BY rate_daily_id DESC) = 1
), valid AS (
  SELECT * FROM days WHERE obs_value IS NOT NULL
), months AS (
  SELECT currency, series_key, CAST(date_trunc('month', time_period) AS DATE) AS month_start,
    CAST((SUM(CAST(obs_value * 1000000 AS HUGEINT)) // COUNT(*)) AS DOUBLE) / 1000000 AS actual
  FROM valid GROUP BY ALL HAVING actual > 0
), anchored AS (
  SELECT m.*, v.time_period AS anchor, CAST(v.obs_value AS DOUBLE) AS last_known
  FROM months m ASOF JOIN valid v ON v.currency = m.currency AND v.series_key = m.series_key AND v.time_period < m.month_start
), windows AS (
  SELECT a.currency, a.series_key, a.month_start, a.actual, a.last_known, n,
    CAST((SUM(CAST(v.obs_value * 1000000 AS HUGEINT)) // COUNT(*)) AS DOUBLE) / 1000000 AS rate, COUNT(*) AS points
  FROM anchored a CROSS JOIN (VALUES (30), (60), (90)) w(n)
  JOIN valid v ON v.currency = a.currency AND v.series_key = a.series_key AND v.time_period <= a.anchor AND v.time_period > a.anchor - n
  GROUP BY ALL
), wide AS (
  SELECT currency, series_key, month_start, actual, last_known, MAX(rate) FILTER (n = 30) AS r30, MAX(rate) FILTER (n = 60) AS r60,
    MAX(rate) FILTER (n = 90) AS r90, MAX(points) FILTER (n = 30) AS p30, MAX(points) FILTER (n = 60) AS p60, MAX(points) FILTER (n = 90) AS p90
  FROM windows GROUP BY ALL
), forecasts AS (
  SELECT currency, series_key, actual, unnest(['STABLE_30D', 'STABLE_60D', 'STABLE_90D', 'LAST_KNOWN', 'LADDER']) AS method,
    unnest([r30, r60, r90, last_known, CASE WHEN p90 >= 60 THEN r90 WHEN p60 >= 39 THEN r60 WHEN p30 >= 20 THEN r30 ELSE last_known END]) AS forecast
  FROM wide
)
SELECT currency, series_key, method, COUNT(*) AS n_months, AVG(ABS(forecast / actual - 1)) AS mean_abs_error,
  MAX(ABS(forecast / actual - 1)) AS max_abs_error, SQRT(AVG((forecast / actual - 1) * (forecast / actual - 1))) AS rmse
FROM forecasts GROUP BY ALL
