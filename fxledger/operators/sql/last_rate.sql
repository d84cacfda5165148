-- Last confirmed (status 'A', non-NULL) rate of each active series: its
-- confirmed days ranked from the newest, the higher value first on equal days.
WITH confirmed AS (
  SELECT series_key, time_period, obs_value,
         row_number() OVER (PARTITION BY series_key ORDER BY time_period DESC, obs_value DESC) AS place
  FROM daily_rates
  WHERE obs_status = 'A' AND obs_value IS NOT NULL
)
SELECT s.currency, s.series_key, c.time_period AS last_rate_date, c.obs_value AS last_rate_value
FROM rate_series s
LEFT JOIN confirmed c ON c.series_key = s.series_key AND c.place = 1
WHERE s.is_active
