-- Saved tariff snapshots beside the rates recomputed as of their date.
WITH ends AS (SELECT DISTINCT asof_date AS cutoff FROM tariff_monthly),
valid AS (
  SELECT e.cutoff, d.currency, d.series_key, d.time_period, d.obs_value
  FROM ends e JOIN daily_rates d ON d.time_period <= e.cutoff WHERE d.obs_value IS NOT NULL
), anchor AS (
  SELECT cutoff, currency, series_key, MAX(time_period) AS asof_date FROM valid GROUP BY 1, 2, 3
), w AS (
  SELECT a.cutoff, a.currency, a.series_key, a.asof_date,
    SUM(CASE WHEN v.time_period > a.asof_date - INTERVAL 30 DAY THEN CAST(v.obs_value * 1000000 AS HUGEINT) END) AS s30,
    COUNT(CASE WHEN v.time_period > a.asof_date - INTERVAL 30 DAY THEN 1 END) AS n30,
    SUM(CASE WHEN v.time_period > a.asof_date - INTERVAL 60 DAY THEN CAST(v.obs_value * 1000000 AS HUGEINT) END) AS s60,
    COUNT(CASE WHEN v.time_period > a.asof_date - INTERVAL 60 DAY THEN 1 END) AS n60,
    SUM(CASE WHEN v.time_period > a.asof_date - INTERVAL 90 DAY THEN CAST(v.obs_value * 1000000 AS HUGEINT) END) AS s90,
    COUNT(CASE WHEN v.time_period > a.asof_date - INTERVAL 90 DAY THEN 1 END) AS n90,
    MAX(CASE WHEN v.time_period = a.asof_date THEN v.obs_value END) AS last_known
  FROM anchor a JOIN valid v ON v.cutoff = a.cutoff AND v.currency = a.currency AND v.series_key = a.series_key
   AND v.time_period <= a.asof_date
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *,
    CASE WHEN n90 >= 60 THEN CAST(CAST(s90 // n90 AS DECIMAL(38,0)) / 1000000 AS DECIMAL(18,6))
         WHEN n60 >= 39 THEN CAST(CAST(s60 // n60 AS DECIMAL(38,0)) / 1000000 AS DECIMAL(18,6))
         WHEN n30 >= 20 THEN CAST(CAST(s30 // n30 AS DECIMAL(38,0)) / 1000000 AS DECIMAL(18,6))
         ELSE last_known END AS tariff_rate,
    CASE WHEN n90 >= 60 THEN 90 WHEN n60 >= 39 THEN 60 WHEN n30 >= 20 THEN 30 ELSE 0 END AS wd
  FROM w
), computed AS (
  SELECT cutoff AS asof_date, currency, series_key, tariff_rate, CAST(wd AS INTEGER) AS wd FROM r WHERE tariff_rate IS NOT NULL
)
SELECT COALESCE(s.asof_date, c.asof_date) AS asof_date, COALESCE(s.currency, c.currency) AS currency,
  COALESCE(s.series_key, c.series_key) AS series_key,
  CASE WHEN s.asof_date IS NULL THEN 'MISSING_IN_TARGET' WHEN c.asof_date IS NULL THEN 'EXTRA_IN_TARGET'
    WHEN s.tariff_rate IS DISTINCT FROM c.tariff_rate OR s.tariff_rate_window_days IS DISTINCT FROM c.wd THEN 'VALUE_MISMATCH'
    ELSE 'OK' END AS status,
  s.tariff_rate AS saved_rate, c.tariff_rate AS computed_rate, CAST(s.tariff_rate - c.tariff_rate AS DECIMAL(18,6)) AS rate_difference,
  s.tariff_rate_window_days AS saved_window_days, c.wd AS computed_window_days
FROM tariff_monthly s FULL JOIN computed c
  ON s.asof_date = c.asof_date AND s.currency = c.currency AND s.series_key = c.series_key
