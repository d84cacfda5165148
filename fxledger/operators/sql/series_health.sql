-- Data summary, last confirmed rate and pricing rate of every configured series.
WITH summary AS (
{series_summary.sql}
), confirmed AS (
{last_rate.sql}
), priced AS (
{tariff_rates.sql}
)
SELECT s.rate_series_id, s.currency, s.series_key, s.is_active, s.daily_row_count, s.last_time_period, s.is_active_but_missing_daily,
  s.days_since_last_rate, c.last_rate_date, c.last_rate_value, p.tariff_rate, p.tariff_rate_source
FROM summary s LEFT JOIN confirmed c ON c.series_key = s.series_key AND c.currency = s.currency
LEFT JOIN priced p ON p.series_key = s.series_key AND p.currency = s.currency
