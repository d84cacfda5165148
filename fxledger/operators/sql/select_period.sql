-- Stored observations in the default load period, 1999-04-01 to 2026-12-31.
SELECT rate_daily_id, currency, time_period, series_key, obs_value, obs_status
FROM daily_rates WHERE time_period BETWEEN DATE '1999-04-01' AND DATE '2026-12-31'
