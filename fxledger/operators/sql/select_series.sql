-- Distinct daily euro series keys matching D..EUR.SP00.A.
SELECT DISTINCT series_key, split_part(substr(series_key, 5), '.', 2) AS currency
FROM daily_rates
WHERE starts_with(series_key, 'EXR.')
  AND len(string_split(substr(series_key, 5), '.')) = 5
  AND split_part(substr(series_key, 5), '.', 1) = 'D'
  AND split_part(substr(series_key, 5), '.', 3) = 'EUR'
  AND split_part(substr(series_key, 5), '.', 4) = 'SP00'
  AND split_part(substr(series_key, 5), '.', 5) = 'A'
