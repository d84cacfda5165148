-- Rates per unit of DQL for every currency and calendar day up to the business date.
WITH known AS (
  SELECT currency, time_period, arg_max(obs_value, rate_daily_id) AS value FROM daily_rates
  WHERE obs_value > 0 AND currency <> 'EUR' GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series((SELECT MIN(time_period) FROM known), DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS rate_day
), valued AS (
  SELECT c.currency, d.rate_day, k.time_period AS rate_date, CAST(k.value AS DOUBLE) AS value
  FROM days d CROSS JOIN (SELECT DISTINCT currency FROM known) c
  ASOF JOIN known k ON k.currency = c.currency AND d.rate_day >= k.time_period
  UNION ALL SELECT 'EUR', rate_day, rate_day, 1 FROM days
)
SELECT v.currency, v.rate_day, v.value / b.value AS rate, v.rate_date, b.rate_date AS base_rate_date
FROM valued v JOIN valued b ON b.currency = 'DQL' AND b.rate_day = v.rate_day
