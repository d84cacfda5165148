-- Active tracked series.
SELECT series_key, currency FROM rate_series WHERE is_active
