-- Technical observations shaped as business history rows (whole range).
SELECT CAST(m.currency_id AS BIGINT) AS currency_id,
  CAST(d.time_period AS TIMESTAMP) AS valid_from,
  CAST(d.time_period AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 3 MILLISECOND AS valid_to,
  CAST(d.obs_value AS DECIMAL(18,12)) AS rate,
  CASE WHEN d.obs_value = 0 THEN NULL ELSE
    CAST(CAST((2000000000000000000 + CAST(abs(d.obs_value) * 1000000 AS HUGEINT))
      // (2 * CAST(abs(d.obs_value) * 1000000 AS HUGEINT)) * sign(d.obs_value) AS DECIMAL(38,0)) / 1000000000000 AS DECIMAL(18,12)) END AS inverse_rate,
  'etl' AS modified_by, rtrim(d.currency) AS source_currency, d.time_period AS source_time_period
FROM daily_rates d JOIN currency_master m ON rtrim(m.symbol) = rtrim(d.currency)
WHERE d.obs_value IS NOT NULL
