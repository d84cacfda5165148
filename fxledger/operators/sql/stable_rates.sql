-- Stable 30/60/90-day rates per (currency, series_key): truncated means of
-- non-NULL values in calendar windows ending at the series' last valid day.
WITH valid AS (
  SELECT currency, series_key, time_period, obs_value
  FROM daily_rates WHERE obs_value IS NOT NULL
), anchor AS (
  SELECT currency, series_key, MAX(time_period) AS asof_date FROM valid GROUP BY 1, 2
), w AS (
  SELECT a.currency, a.series_key, a.asof_date,
    SUM(CASE WHEN v.time_period > a.asof_date - INTERVAL 30 DAY THEN CAST(v.obs_value * 1000000 AS HUGEINT) END) AS s30,
    COUNT(CASE WHEN v.time_period > a.asof_date - INTERVAL 30 DAY THEN 1 END) AS n30,
    SUM(CASE WHEN v.time_period > a.asof_date - INTERVAL 60 DAY THEN CAST(v.obs_value * 1000000 AS HUGEINT) END) AS s60,
    COUNT(CASE WHEN v.time_period > a.asof_date - INTERVAL 60 DAY THEN 1 END) AS n60,
    SUM(CASE WHEN v.time_period > a.asof_date - INTERVAL 90 DAY THEN CAST(v.obs_value * 1000000 AS HUGEINT) END) AS s90,
    COUNT(CASE WHEN v.time_period > a.asof_date - INTERVAL 90 DAY THEN 1 END) AS n90
  FROM anchor a JOIN valid v ON v.currency = a.currency AND v.series_key = a.series_key
   AND v.time_period <= a.asof_date
  GROUP BY 1, 2, 3
)
SELECT currency, series_key, CAST(asof_date AS DATE) AS asof_date,
  CAST(CAST(s30 // n30 AS DECIMAL(38,0)) / 1000000 AS DECIMAL(18,6)) AS stable_rate_30d,
  CAST(CAST(s60 // n60 AS DECIMAL(38,0)) / 1000000 AS DECIMAL(18,6)) AS stable_rate_60d,
  CAST(CAST(s90 // n90 AS DECIMAL(38,0)) / 1000000 AS DECIMAL(18,6)) AS stable_rate_90d,
  CAST(n30 AS INTEGER) AS nb_points_30d, CAST(n60 AS INTEGER) AS nb_points_60d, CAST(n90 AS INTEGER) AS nb_points_90d
FROM w
