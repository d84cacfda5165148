-- Min, max, mean and median of the store's numeric columns.
SELECT 'rate_daily_id' AS variable, CAST(MIN(rate_daily_id) AS DOUBLE) AS min_value, CAST(MAX(rate_daily_id) AS DOUBLE) AS max_value,
  AVG(rate_daily_id) AS mean_value, CAST(quantile_cont(rate_daily_id, 0.5) AS DOUBLE) AS median_value FROM daily_rates
UNION ALL SELECT 'obs_value', CAST(MIN(obs_value) AS DOUBLE), CAST(MAX(obs_value) AS DOUBLE), CAST(AVG(obs_value) AS DOUBLE),
  quantile_cont(CAST(obs_value AS DOUBLE), 0.5) FROM daily_rates
UNION ALL SELECT 'decimals', MIN(decimals), MAX(decimals), AVG(decimals), quantile_cont(CAST(decimals AS DOUBLE), 0.5) FROM daily_rates
UNION ALL SELECT 'unit_mult', MIN(unit_mult), MAX(unit_mult), AVG(unit_mult), quantile_cont(CAST(unit_mult AS DOUBLE), 0.5) FROM daily_rates
