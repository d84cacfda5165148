-- Every missing market day of each active series, put together to runs.
WITH valid AS (SELECT DISTINCT series_key, time_period FROM daily_rates WHERE obs_value IS NOT NULL),
market AS (
  SELECT time_period, ROW_NUMBER() OVER (ORDER BY time_period) AS number
  FROM (SELECT DISTINCT time_period FROM valid)
), begun AS (
  SELECT series_key, MIN(time_period) AS first_day FROM valid
  WHERE series_key IN (SELECT series_key FROM rate_series WHERE is_active) GROUP BY 1
), missing AS (
  SELECT b.series_key, m.time_period, m.number,
    m.number - ROW_NUMBER() OVER (PARTITION BY b.series_key ORDER BY m.number) AS run
  FROM begun b JOIN market m ON m.time_period > b.first_day
  WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.series_key = b.series_key AND v.time_period = m.time_period)
)
SELECT series_key, MIN(time_period) AS gap_start, MAX(time_period) AS gap_end, COUNT(*) AS n_missing_days,
  MAX(number) = (SELECT MAX(number) FROM market) AS is_open
FROM missing GROUP BY series_key, run
