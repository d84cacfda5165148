-- Pricing rate per series by the 90/60/30-day ladder, else the last value.
WITH stable AS (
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

), priced AS (
  SELECT s.*,
    (SELECT MAX(d.obs_value) FROM daily_rates d WHERE d.currency = s.currency AND d.series_key = s.series_key
       AND d.time_period = s.asof_date AND d.obs_value IS NOT NULL) AS last_known_rate
  FROM stable s
), chosen AS (
  SELECT *,
    CASE WHEN nb_points_90d >= 60 THEN stable_rate_90d WHEN nb_points_60d >= 39 THEN stable_rate_60d
         WHEN nb_points_30d >= 20 THEN stable_rate_30d ELSE last_known_rate END AS tariff_rate,
    CASE WHEN nb_points_90d >= 60 THEN 90 WHEN nb_points_60d >= 39 THEN 60
         WHEN nb_points_30d >= 20 THEN 30 ELSE 0 END AS w,
    CASE WHEN nb_points_90d >= 60 THEN 'STABLE_90D' WHEN nb_points_60d >= 39 THEN 'STABLE_60D'
         WHEN nb_points_30d >= 20 THEN 'STABLE_30D' ELSE 'LAST_KNOWN' END AS src
  FROM priced
)
SELECT currency, series_key, asof_date, tariff_rate,
  CAST(CASE WHEN tariff_rate IS NULL THEN NULL ELSE w END AS INTEGER) AS tariff_rate_window_days,
  CASE WHEN tariff_rate IS NULL THEN 'UNAVAILABLE' ELSE src END AS tariff_rate_source,
  CAST(CASE WHEN tariff_rate IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_tariff_rate_available,
  last_known_rate, stable_rate_30d, stable_rate_60d, stable_rate_90d, nb_points_30d, nb_points_60d, nb_points_90d
FROM chosen
