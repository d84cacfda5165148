-- Missing, complete rate, mean, sd and quartiles of the history's numeric columns.
SELECT v.variable, CAST(COUNT(*) - COUNT(x) AS BIGINT) AS n_missing, 1 - (COUNT(*) - COUNT(x)) / COUNT(*) AS complete_rate,
  AVG(x) AS mean, stddev_samp(x) AS sd, MIN(x) AS p0, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
  quantile_cont(x, 0.75) AS p75, MAX(x) AS p100
FROM (
  SELECT 'history_id' AS variable, CAST(history_id AS DOUBLE) AS x FROM currency_history
  UNION ALL SELECT 'currency_id', CAST(currency_id AS DOUBLE) FROM currency_history
  UNION ALL SELECT 'rate', CAST(rate AS DOUBLE) FROM currency_history
  UNION ALL SELECT 'inverse_rate', CAST(inverse_rate AS DOUBLE) FROM currency_history
) v GROUP BY v.variable
