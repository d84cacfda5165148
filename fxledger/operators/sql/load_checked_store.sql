-- Rows that a first load with all constraints checked would reject, with the first rule each breaks.
WITH series_catalog AS (SELECT * FROM (
WITH c AS (
  SELECT DISTINCT * EXCLUDE (line_id, fetched_at) FROM catalog_lines
  WHERE COALESCE(length(KEY) <= 30, TRUE) AND COALESCE(length(TITLE) <= 200, TRUE)
    AND COALESCE(length(TITLE_COMPL) <= 300, TRUE) AND COALESCE(regexp_full_match(CURRENCY, '[A-Z]{3}'), FALSE)
)
SELECT CURRENCY AS currency, KEY AS series_key, TITLE AS title, TITLE_COMPL AS title_compl,
  COUNT(*) OVER (PARTITION BY CURRENCY) > 1 AS dup_currency FROM c
) WHERE NOT dup_currency),
series AS (
  SELECT rate_series_id, currency, CASE WHEN length(currency) > 3 OR length(series_key) > 30 THEN 'width'
    WHEN COUNT(*) OVER (PARTITION BY currency) > 1 THEN 'key'
    WHEN currency NOT IN (SELECT currency FROM series_catalog) THEN 'parent' END AS rule
  FROM rate_series
), known AS (SELECT currency FROM series WHERE rule IS NULL),
children AS (
  SELECT 'daily_rates' AS table_name, rate_daily_id AS row_id, currency, series_key,
    COUNT(*) OVER (PARTITION BY currency, time_period) AS same_key FROM daily_rates
  UNION ALL SELECT 'tariff_monthly', rate_tariff_monthly_id, currency, series_key,
    COUNT(*) OVER (PARTITION BY asof_date, currency) FROM tariff_monthly
)
SELECT 'rate_series' AS table_name, rate_series_id AS row_id, currency, rule FROM series WHERE rule IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT table_name, row_id, currency, CASE WHEN length(currency) > 3 OR length(series_key) > 30 THEN 'width'
    WHEN same_key > 1 THEN 'key' WHEN currency NOT IN (SELECT currency FROM known) THEN 'parent' END AS rule
  FROM children
) WHERE rule IS NOT NULL
