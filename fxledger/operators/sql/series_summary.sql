-- Health of every configured series as of 2026-12-31.
SELECT s.rate_series_id, s.series_key, s.currency, s.is_active,
  d.n AS daily_row_count, d.first_day AS start_time_period, d.last_day AS last_time_period,
  CASE WHEN d.n IS NOT NULL THEN 1 ELSE 0 END AS has_daily_data,
  CASE WHEN s.is_active AND d.n IS NULL THEN 1 ELSE 0 END AS is_active_but_missing_daily,
  CAST(DATE '2026-12-31' - d.last_day AS INTEGER) AS days_since_last_rate
FROM rate_series s LEFT JOIN (
  SELECT series_key, COUNT(*) AS n, MIN(time_period) AS first_day, MAX(time_period) AS last_day
  FROM daily_rates GROUP BY 1) d ON d.series_key = s.series_key
