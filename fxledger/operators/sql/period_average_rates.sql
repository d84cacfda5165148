-- Average and closing rate per series and month, quarter and year.
WITH valid AS (
  SELECT d.currency, d.series_key, d.time_period, d.rate_daily_id, d.obs_value, p.freq, CAST(date_trunc(p.unit, d.time_period) AS DATE) AS period_start
  FROM daily_rates d CROSS JOIN (VALUES ('M', 'month'), ('Q', 'quarter'), ('A', 'year')) p(freq, unit)
  WHERE d.obs_value IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY currency, series_key, freq, period_start
                               ORDER BY time_period DESC, rate_daily_id DESC) AS place
  FROM valid
)
SELECT currency, series_key, freq, period_start, COUNT(*) AS n_points,
  CAST((SUM(CAST(obs_value * 1000000 AS HUGEINT)) // COUNT(*)) AS DECIMAL(30,0)) * 0.000001 AS average_rate,
  MAX(time_period) AS end_date, MAX(CASE WHEN place = 1 THEN obs_value END) AS end_rate
FROM ranked GROUP BY 1, 2, 3, 4
